WITH hours AS (
    SELECT date_trunc('hour', window_start) AS hour_start, count(*) AS bars,
        count(ingested_at) AS known,
        list(date_diff('millisecond', window_end, ingested_at) ORDER BY ingested_at - window_end)
            FILTER (ingested_at IS NOT NULL) AS lags,
        count(*) FILTER (ingested_at > window_end + INTERVAL 5 MINUTE) AS slow_bars
    FROM minute_bars GROUP BY 1
)
SELECT hour_start, bars, bars - known AS unknown_lags, lags[(known + 1) // 2] AS median_lag_ms,
    lags[(95 * known + 99) // 100] AS p95_lag_ms, lags[known] AS max_lag_ms, slow_bars,
    slow_bars > 0 AS alert
FROM hours
