WITH calendar AS (
    SELECT CAST(d AS DATE) AS trade_date,
        CAST(row_number() OVER (ORDER BY d) - 1 AS INT) AS day_index
    FROM range(DATE '2021-01-03', DATE '2022-06-01', INTERVAL 1 DAY) AS days(d)
    WHERE isodow(d) <= 5 ORDER BY d LIMIT 250
),
counts AS (SELECT CAST(trade_time AS DATE) AS trade_date, count(*) AS n FROM trades GROUP BY 1)
SELECT trade_date, day_index, coalesce(n, 0) AS trade_count,
    CASE WHEN n > 0 THEN 'traded'
         WHEN trade_date BETWEEN (SELECT min(trade_date) FROM counts)
             AND (SELECT max(trade_date) FROM counts)
         THEN 'missing' ELSE 'outside' END AS status
FROM calendar LEFT JOIN counts USING (trade_date)
