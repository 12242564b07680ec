WITH buckets AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, b.window_start) AS window_start,
        $rollup_values
    FROM minute_bars b GROUP BY 1, 2
)
SELECT * FROM buckets
WHERE window_start >= (SELECT max(window_start) - INTERVAL 1 HOUR FROM minute_bars)
    AND window_start + INTERVAL 5 MINUTE
        <= (SELECT max(window_start) - INTERVAL 5 MINUTE FROM minute_bars)
