WITH numbers AS (
    SELECT DISTINCT contract_no[1:8] AS contract_day, TRY_CAST(contract_no[10:] AS BIGINT) AS n
    FROM trades WHERE regexp_full_match(contract_no, '\d{8}-\d{6,18}')
),
neighbours AS (SELECT *,
    lag(n) OVER (PARTITION BY contract_day ORDER BY n) AS previous FROM numbers)
SELECT contract_day, previous + 1 AS first_missing, n - 1 AS last_missing,
    n - previous - 1 AS missing_count
FROM neighbours WHERE n > previous + 1
