WITH $ticks,
marked AS (
    SELECT *, trade_time > lag(trade_time) OVER (PARTITION BY symbol
        ORDER BY trade_time) + INTERVAL 2 MINUTE
        AS begins
    FROM ticks WHERE symbol IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY symbol ORDER BY trade_time) AS burst
    FROM marked
)
SELECT symbol, min(trade_time) AS first_time, max(trade_time) AS last_time, count(*) AS trade_count,
    CAST(sum(quantity) AS BIGINT) AS volume, max(rate) AS high, min(rate) AS low
FROM numbered GROUP BY symbol, burst
