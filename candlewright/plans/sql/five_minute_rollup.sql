SELECT symbol, time_bucket(INTERVAL 5 MINUTE, b.window_start) AS window_start,
    $rollup_values
FROM minute_bars b GROUP BY 1, 2
