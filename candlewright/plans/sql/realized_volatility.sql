WITH moves AS (
    SELECT symbol, CAST(window_start AS DATE) AS trade_date,
        ln(close / lag(close) OVER so_far) AS log_return,
        1 - close / max(close) OVER so_far AS drawdown
    FROM minute_bars WHERE close > 0
    WINDOW so_far AS (PARTITION BY symbol, CAST(window_start AS DATE) ORDER BY window_start)
)
SELECT symbol, trade_date, count(log_return) AS return_count,
    sqrt(sum(log_return * log_return)) AS volatility,
    max(drawdown) AS max_drawdown
FROM moves GROUP BY symbol, trade_date HAVING count(*) >= 2
