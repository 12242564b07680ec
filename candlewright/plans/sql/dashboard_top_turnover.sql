WITH $last_hour,
totals AS (
    SELECT symbol, sector, sum(CAST(turnover * 100 AS HUGEINT)) / 100 AS total_turnover,
        CAST(sum(volume) AS BIGINT) AS total_volume,
        $mean_vwap AS avg_vwap,
        CAST(sum(trade_count) AS BIGINT) AS trades
    FROM recent GROUP BY symbol, sector
)
SELECT CAST(row_number() OVER (ORDER BY total_turnover DESC, symbol, sector) AS INT) AS row_no, *,
    CASE WHEN total_turnover >= 1e7 THEN 2 WHEN total_turnover >= 1e6 THEN 1 ELSE 0 END
        AS turnover_band
FROM totals QUALIFY row_no <= 10
