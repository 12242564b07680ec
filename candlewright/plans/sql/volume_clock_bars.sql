WITH RECURSIVE $priced_trades,
queue AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY trade_time, contract_no,
        rate, quantity) AS n
    FROM priced WHERE quantity > 0
),
filled(symbol, trade_date, n, bar_no, fill) AS (
    SELECT symbol, trade_date, n, 1, CAST(quantity AS BIGINT) FROM queue WHERE n = 1
    UNION ALL
    SELECT q.symbol, q.trade_date, q.n, if(fill >= 2000, bar_no + 1, bar_no),
        if(fill >= 2000, 0, fill) + quantity
    FROM filled f JOIN queue q ON q.symbol = f.symbol AND q.trade_date = f.trade_date
        AND q.n = f.n + 1
)
SELECT symbol, trade_date, bar_no, min(trade_time) AS first_time, max(trade_time) AS last_time,
    arg_min(rate, n) AS open, max(rate) AS high, min(rate) AS low, arg_max(rate, n) AS close,
    max(fill) AS volume, count(*) AS trade_count, max(fill) >= 2000 AS complete
FROM filled JOIN queue USING (symbol, trade_date, n) GROUP BY symbol, trade_date, bar_no
