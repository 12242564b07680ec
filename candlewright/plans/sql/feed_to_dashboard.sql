WITH $ticks,
used AS (SELECT * FROM ticks),
$minute_bars_of_used,
accepted AS (SELECT * FROM bars WHERE COLUMNS(*) IS NOT NULL),
stored AS (
    SELECT * EXCLUDE (ingested_at) FROM minute_bars ANTI JOIN accepted USING (symbol, window_start)
    UNION ALL
    SELECT * FROM accepted
),
totals AS (
    SELECT symbol, sector, sum(CAST(turnover * 100 AS HUGEINT)) / 100 AS total_turnover,
        CAST(sum(volume) AS BIGINT) AS total_volume,
        $mean_vwap AS avg_vwap,
        CAST(sum(trade_count) AS BIGINT) AS trades
    FROM stored WHERE window_start >= (SELECT max(window_start) - INTERVAL 1 HOUR FROM stored)
    GROUP BY symbol, sector
)
SELECT CAST(row_number() OVER (ORDER BY total_turnover DESC, symbol, sector) AS INT) AS row_no, *
FROM totals QUALIFY row_no <= 10
