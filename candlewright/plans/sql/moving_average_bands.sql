SELECT symbol, window_start, close,
    if(count(*) OVER span = 20, avg(close) OVER span, NULL) AS moving_average,
    moving_average + 2 * stddev_pop(close) OVER span AS upper_band,
    moving_average - 2 * stddev_pop(close) OVER span AS lower_band
FROM minute_bars WINDOW span AS (PARTITION BY symbol ORDER BY window_start ROWS 19 PRECEDING)
