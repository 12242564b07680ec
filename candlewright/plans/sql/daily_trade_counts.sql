WITH days AS (
    SELECT CAST(trade_time AS DATE) AS trade_date, count(*) AS trade_count,
        sum(count(*)) OVER () AS total, count(*) OVER () AS n
    FROM trades WHERE isodow(trade_time) <= 5 GROUP BY 1
)
SELECT trade_date, trade_count, total / n AS mean_count, trade_count / mean_count AS ratio,
    10 * trade_count * n NOT BETWEEN 8 * total AND 12 * total AS unusual
FROM days
