WITH $last_hour
SELECT window_start AS bar_time, CAST(row_number() OVER (ORDER BY window_start) AS INT) AS row_no,
    open, high, low, close,
    CASE WHEN close > open THEN 'up' WHEN close < open THEN 'down' ELSE 'flat' END AS direction
FROM recent WHERE symbol = 'ZQRT'
