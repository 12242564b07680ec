WITH days AS (
    SELECT CAST(b.window_start AS DATE) AS trade_date, symbol,
        $rollup_values
    FROM minute_bars b GROUP BY 1, 2
),
moved AS (
    SELECT *, if(close > open, 'gainer', 'loser') AS side,
        abs(round(close * 100) - round(open * 100)) / round(open * 100) AS size
    FROM days WHERE open > 0 AND close > 0 AND close <> open
)
SELECT trade_date, side,
    CAST(row_number() OVER (PARTITION BY trade_date, side ORDER BY size DESC, symbol) AS INT)
        AS row_no,
    symbol, open, close, close / open - 1 AS price_change, turnover
FROM moved QUALIFY row_no <= 10
