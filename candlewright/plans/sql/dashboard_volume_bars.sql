WITH $last_hour
SELECT window_start AS bar_time, CAST(row_number() OVER (ORDER BY window_start) AS INT) AS row_no,
    volume
FROM recent WHERE symbol = 'ZQRT'
