SELECT count(*) AS total_rows, count(DISTINCT contract_no) AS contracts,
    count(DISTINCT symbol) AS symbols,
    count(DISTINCT CAST(trade_time AS DATE)) AS trade_dates,
    min(trade_time) AS first_time, max(trade_time) AS last_time,
    count(*) - count(trade_time) AS rows_without_time,
    CAST(sum(quantity) AS BIGINT) AS volume, sum(CAST(amount * 100 AS HUGEINT)) / 100 AS turnover,
    (SELECT string_agg(contract_no, ',' ORDER BY trade_time, contract_no)
     FROM (SELECT * FROM trades WHERE trade_time IS NOT NULL ORDER BY trade_time,
         contract_no LIMIT 5)
    ) AS first_contracts
FROM trades
