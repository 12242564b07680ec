WITH $ticks,
bars AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, trade_time) AS window_start,
        time_bucket(INTERVAL 5 MINUTE, trade_time) + INTERVAL 5 MINUTE AS window_end,
        $bar_values
    FROM ticks GROUP BY 1, 2, 3
)
SELECT * REPLACE (turnover / nullif(volume, 0) AS vwap) FROM bars
WHERE window_end <= (SELECT max(trade_time) - INTERVAL 10 MINUTE FROM ticks)
