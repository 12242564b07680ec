WITH $ticks,
placed AS (
    SELECT symbol, partition_no, count(*) AS n,
        count(*) FILTER (msg_key IS DISTINCT FROM encode(symbol)) AS wrong
    FROM ticks WHERE symbol IS NOT NULL GROUP BY ALL
)
SELECT symbol, CAST(sum(n) AS BIGINT) AS ticks, sum(n) / sum(sum(n)) OVER () AS share,
    count(*) AS partition_count,
    first(partition_no ORDER BY n DESC, partition_no) AS main_partition,
    CAST(sum(n) - max(n) AS BIGINT) AS stray_ticks, CAST(sum(wrong) AS BIGINT) AS wrong_keys
FROM placed GROUP BY symbol
