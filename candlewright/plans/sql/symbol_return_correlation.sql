WITH $priced_trades,
leaders AS (SELECT symbol FROM priced GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 50),
day_returns AS (
    SELECT symbol, trade_date,
        ln(round(100 * last(rate ORDER BY trade_time, contract_no, rate))
           / round(100 * first(rate ORDER BY trade_time, contract_no, rate))) AS r
    FROM priced SEMI JOIN leaders USING (symbol) GROUP BY symbol, trade_date
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days,
    if(count(DISTINCT a.r) > 1 AND count(DISTINCT b.r) > 1, corr(a.r, b.r), NULL) AS correlation
FROM day_returns a JOIN day_returns b ON a.trade_date = b.trade_date AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING count(*) >= 10
