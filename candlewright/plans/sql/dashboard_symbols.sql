SELECT symbol, CAST(row_number() OVER (ORDER BY symbol) AS INT) AS row_no FROM minute_bars
GROUP BY symbol
