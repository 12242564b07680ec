WITH minutes AS (
    SELECT unnest(generate_series(day + TIME '11:00', day + TIME '15:00', INTERVAL 1 MINUTE))
        AS moment
    FROM (SELECT DISTINCT CAST(window_start AS DATE) AS day FROM minute_bars) WHERE isodow(day) <= 5
),
prices AS (
    SELECT m.sector, moment, b.window_start = moment AS has_traded,
        coalesce(b.close, base_price) / base_price AS ratio
    FROM (FROM listings, minutes WHERE base_price > 0) m
    ASOF LEFT JOIN (FROM minute_bars WHERE close > 0) b
        ON b.symbol = m.symbol AND moment >= b.window_start
)
SELECT sector, moment AS window_start, count(*) AS members,
    count(*) FILTER (has_traded) AS traded, 100 * avg(ratio) AS index_level
FROM prices GROUP BY moment, ROLLUP (sector)
