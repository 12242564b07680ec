WITH RECURSIVE links AS (
    SELECT symbol, seller, buyer,
        sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY symbol, seller) AS part
    FROM trades WHERE symbol IS NOT NULL AND quantity > 0 AND buyer <> seller
    GROUP BY symbol, seller, buyer
),
nodes AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS n
    FROM (SELECT symbol, seller AS broker FROM links UNION SELECT symbol, buyer FROM links)
),
moves AS (
    SELECT symbol, seller AS source, buyer AS target, 0.85 * part AS passed, 0e0 AS base FROM links
    UNION ALL
    SELECT a.symbol, a.broker, b.broker, 0.85 / a.n, 0 FROM nodes a JOIN nodes b USING (symbol)
    WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.symbol = a.symbol AND l.seller = a.broker)
    UNION ALL
    SELECT symbol, broker, broker, 0, 0.15 / n FROM nodes
),
scores(step, symbol, broker, score) AS (
    SELECT 0, symbol, broker, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, s.symbol, target, sum(score * passed + base)
    FROM scores s JOIN moves m ON m.symbol = s.symbol AND m.source = s.broker
    WHERE step < 20 GROUP BY step, s.symbol, target
)
SELECT symbol, broker, score FROM scores WHERE step = 20
