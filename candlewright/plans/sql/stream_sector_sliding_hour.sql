WITH $ticks,
spread AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, trade_time) - to_minutes(5 * unnest(range(12)))
        AS window_start
    FROM ticks
)
SELECT sector, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS trade_count,
    CAST(sum(quantity) AS BIGINT) AS volume, sum(CAST(amount * 100 AS HUGEINT)) / 100 AS turnover,
    turnover / nullif(volume, 0) AS vwap
FROM spread GROUP BY sector, window_start
