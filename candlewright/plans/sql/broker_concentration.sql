WITH purchases AS (
    SELECT symbol, CAST(trade_time AS DATE) AS trade_date, buyer, sum(quantity) AS shares
    FROM trades WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND buyer IS NOT NULL
        AND quantity > 0
    GROUP BY ALL
)
SELECT symbol, trade_date, CAST(sum(shares) AS BIGINT) AS volume, count(*) AS buyers,
    first(buyer ORDER BY shares DESC, buyer) AS top_buyer, max(shares) / sum(shares) AS top_share,
    list_sum(list(shares ORDER BY shares DESC)[1:5]) / sum(shares) AS top5_share,
    sum(shares * shares) / (sum(shares) * sum(shares)) AS concentration
FROM purchases GROUP BY symbol, trade_date
