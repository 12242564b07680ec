WITH $ticks,
tape AS (
    SELECT contract_no, count(*) AS n,
        list_sort(list(DISTINCT [symbol, quantity::TEXT, rate::TEXT, trade_time::TEXT]))
        AS variants
    FROM trades WHERE contract_no[1:8] IN (SELECT contract_no[1:8] FROM ticks) GROUP BY contract_no
),
feed AS (
    SELECT contract_no, count(*) AS n,
        list_sort(list(DISTINCT [symbol, quantity::TEXT, rate::TEXT, trade_time::TEXT]))
        AS variants
    FROM ticks WHERE contract_no[1:8] IN (SELECT contract_no[1:8] FROM trades) GROUP BY contract_no
)
SELECT contract_no,
    CASE WHEN feed.n IS NULL THEN 'tape_only' WHEN tape.n IS NULL THEN 'feed_only'
         WHEN tape.variants IS DISTINCT FROM feed.variants THEN 'different'
         WHEN tape.n > 1 OR feed.n > 1 THEN 'repeated' END AS status,
    coalesce(tape.n, 0) AS tape_rows, coalesce(feed.n, 0) AS feed_rows
FROM tape FULL JOIN feed USING (contract_no) WHERE status IS NOT NULL
