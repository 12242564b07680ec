-- checked: the record lines with their typed fields, and the reason if a line fails.
split_lines AS (
    SELECT *,
        regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){8}')
            AS has_nine,
        [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
         FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM tape_lines WHERE line_text <> '' AND NOT starts_with(line_text, 'contract_no,')
),
typed_lines AS (
    SELECT *, f[1] AS contract_no, f[2] AS symbol,
        if(regexp_full_match(f[3], '-?\d+'), TRY_CAST(f[3] AS INT), NULL) AS buyer,
        if(regexp_full_match(f[4], '-?\d+'), TRY_CAST(f[4] AS INT), NULL) AS seller,
        if(regexp_full_match(f[5], '-?\d+'), TRY_CAST(f[5] AS INT), NULL) AS quantity,
        if(regexp_full_match(f[6], '-?(\d+\.?\d*|\.\d+)'), TRY_CAST(f[6] AS DOUBLE), NULL) AS rate,
        if(regexp_full_match(f[7], '-?(\d+\.?\d*|\.\d+)'), TRY_CAST(f[7] AS DOUBLE), NULL)
            AS amount,
        if(regexp_full_match(f[8], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{3}'),
           TRY_CAST(f[8] AS TIMESTAMP), NULL) AS trade_time,
        f[9] AS sector
    FROM split_lines
),
checked AS (
    SELECT *, CASE
        WHEN NOT has_nine THEN 'field_count'
        WHEN symbol IS NULL THEN 'no_symbol'
        WHEN buyer IS NULL OR seller IS NULL OR quantity IS NULL THEN 'bad_integer'
        WHEN f[6] IS NOT NULL AND rate IS NULL OR f[7] IS NOT NULL
            AND amount IS NULL THEN 'bad_decimal'
    END AS reason
    FROM typed_lines
)
