WITH totals AS (
    SELECT ['day_sector', 'day', 'sector', 'all'][grouping(trade_date, sector) + 1] AS group_level,
        trade_date, sector, count(DISTINCT symbol) AS symbols,
        CAST(sum(volume) AS BIGINT) AS volume,
        sum(CAST(turnover * 100 AS HUGEINT)) / 100 AS turnover,
        CAST(sum(trade_count) AS BIGINT) AS trade_count
    FROM (SELECT *, CAST(window_start AS DATE) AS trade_date FROM minute_bars)
    GROUP BY CUBE (trade_date, sector) HAVING count(*) > 0
)
SELECT *, turnover / nullif(volume, 0) AS vwap,
    turnover / nullif(if(group_level = 'day_sector',
        max(turnover) FILTER (group_level = 'day') OVER (PARTITION BY trade_date),
        max(turnover) FILTER (group_level = 'all') OVER ()), 0) AS share
FROM totals
