SELECT CAST(time_bucket(INTERVAL 7 DAY, window_start, TIMESTAMP '1970-01-01') AS DATE)
    AS chunk_start,
    count(*) AS bars, count(DISTINCT symbol) AS symbols,
    min(window_start) AS first_bar, max(window_start) AS last_bar,
    CAST(sum(volume) AS BIGINT) AS volume, sum(CAST(turnover * 100 AS HUGEINT)) / 100 AS turnover
FROM minute_bars GROUP BY 1
