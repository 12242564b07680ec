SELECT symbol, buyer, count(*) AS estimated_trades,
    CAST(sum(count(*)) OVER () AS BIGINT) AS total_trades
FROM trades WHERE symbol IS NOT NULL AND buyer IS NOT NULL GROUP BY symbol, buyer
QUALIFY estimated_trades * 500 >= total_trades
