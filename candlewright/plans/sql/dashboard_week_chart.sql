SELECT bar_time, open, high, low, close, volume, vwap
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, b.window_start) AS bar_time, $rollup_values
    FROM minute_bars b WHERE symbol = 'ZQRT' GROUP BY 1
)
WHERE CAST(bar_time AS DATE) > (SELECT CAST(max(window_start) AS DATE) - 7 FROM minute_bars)
