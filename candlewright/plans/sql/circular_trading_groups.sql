WITH RECURSIVE links AS (
    SELECT DISTINCT symbol, CAST(trade_time AS DATE) AS trade_date, quantity, seller AS source,
        buyer AS target
    FROM trades WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND quantity > 0
        AND buyer <> seller
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT r.symbol, r.trade_date, r.quantity, r.source, l.target
    FROM reach r JOIN links l
        ON l.symbol = r.symbol AND l.trade_date = r.trade_date AND l.quantity = r.quantity
            AND l.source = r.target
)
SELECT a.symbol, a.trade_date, a.quantity, a.source AS broker, min(a.target) AS group_id,
    CAST(count(*) AS INT) AS group_size
FROM reach a JOIN reach b
    ON a.symbol = b.symbol AND a.trade_date = b.trade_date AND a.quantity = b.quantity
    AND a.source = b.target AND a.target = b.source
GROUP BY ALL
