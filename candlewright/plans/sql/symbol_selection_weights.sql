WITH weighted AS (
    SELECT symbol, sector, avg_volume, coalesce(weight, 0.02) AS sector_weight,
        (SELECT count(*) FROM trades t WHERE t.symbol = l.symbol) AS trade_count
    FROM listings l LEFT JOIN sector_weights USING (sector)
)
SELECT symbol, sector, sector_weight,
    sector_weight * avg_volume / nullif(sum(sector_weight * avg_volume) OVER (), 0)
        AS expected_share,
    trade_count, trade_count / nullif(sum(trade_count) OVER (), 0) AS observed_share
FROM weighted
