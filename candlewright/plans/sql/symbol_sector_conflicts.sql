WITH pairs AS (
    SELECT symbol, sector, count(*) AS trade_count,
        count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS share
    FROM trades WHERE symbol IS NOT NULL GROUP BY symbol, sector
)
SELECT symbol, p.sector,
    CASE WHEN l.sector IS NULL THEN 'unlisted' WHEN p.sector IS NULL THEN 'no_sector'
         ELSE 'other_sector' END AS problem,
    l.sector AS listed_sector, trade_count, share
FROM pairs p LEFT JOIN listings l USING (symbol)
WHERE (p.sector = l.sector) IS NOT TRUE
