WITH $priced_trades,
closes AS (
    SELECT symbol, trade_date, last(rate ORDER BY trade_time, contract_no, rate) AS close
    FROM priced GROUP BY symbol, trade_date
),
moves AS (SELECT *,
    ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date)) AS r FROM closes)
SELECT symbol, count(r) AS return_count, stddev_samp(r) AS volatility,
    avg(r) + var_samp(r) / 2 AS drift, arg_max(close, trade_date) AS last_close
FROM moves GROUP BY symbol HAVING count(r) >= 5
