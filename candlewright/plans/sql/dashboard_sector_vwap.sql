WITH $last_hour,
means AS (
    SELECT sector,
        $mean_vwap AS avg_vwap
    FROM recent GROUP BY sector
)
SELECT sector, CAST(row_number() OVER (ORDER BY avg_vwap DESC, sector) AS INT) AS row_no, avg_vwap,
    avg_vwap * 100 / nullif(sum(CAST(avg_vwap * 100 AS HUGEINT)) OVER (), 0) AS share
FROM means
