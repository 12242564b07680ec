-- priced: the trades with a symbol, a time and a positive rate.
priced AS (
    SELECT *, CAST(trade_time AS DATE) AS trade_date FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND rate > 0
)
