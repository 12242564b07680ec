WITH $priced_trades,
days AS (
    SELECT symbol, trade_date,
        $bar_values
    FROM priced GROUP BY symbol, trade_date
)
SELECT * EXCLUDE (sector),
    lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close,
    close / previous_close - 1 AS price_change
FROM days
