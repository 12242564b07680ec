SELECT CAST(window_start AS DATE) AS trade_date,
    if((SELECT CAST(max(window_start) AS DATE) FROM minute_bars) - CAST(window_start AS DATE) > 30,
        'cold', 'hot')
        AS tier,
    count(*) AS bars, count(DISTINCT symbol) AS symbols, CAST(sum(volume) AS BIGINT) AS volume,
    sum(CAST(turnover * 100 AS HUGEINT)) / 100 AS turnover,
    CAST(sum(trade_count) AS BIGINT) AS trade_count
FROM minute_bars GROUP BY 1, 2
