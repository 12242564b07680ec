-- decoded_ticks: every trade message with its well-typed fields. ticks: those with a real time.
tick_bodies AS (
    SELECT *, CASE WHEN json_type(try(CAST(try(decode(msg_value)) AS JSON))) = 'OBJECT'
                   THEN try(decode(msg_value)) END AS body
    FROM tick_messages
),
decoded_ticks AS (
    SELECT partition_no, msg_offset, sent_at, msg_key, msg_value, body,
        if(json_type(body, '/contract_no') = 'VARCHAR', body ->> 'contract_no', NULL)
            AS contract_no,
        if(json_type(body, '/symbol') = 'VARCHAR', body ->> 'symbol', NULL) AS symbol,
        if(json_type(body, '/buyer') LIKE '%INT', TRY_CAST(body ->> 'buyer' AS INT), NULL) AS buyer,
        if(json_type(body, '/seller') LIKE '%INT', TRY_CAST(body ->> 'seller' AS INT), NULL)
            AS seller,
        if(json_type(body, '/quantity') LIKE '%INT', TRY_CAST(body ->> 'quantity' AS INT), NULL)
            AS quantity,
        if(json_type(body, '/rate') <> 'VARCHAR', TRY_CAST(body ->> 'rate' AS DOUBLE), NULL)
            AS rate,
        if(json_type(body, '/amount') <> 'VARCHAR', TRY_CAST(body ->> 'amount' AS DOUBLE), NULL)
            AS amount,
        if(regexp_full_match(body ->> 'trade_time',
            '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{3}'),
           TRY_CAST(body ->> 'trade_time' AS TIMESTAMP), NULL) AS trade_time,
        if(json_type(body, '/sector') = 'VARCHAR', body ->> 'sector', NULL) AS sector
    FROM tick_bodies
),
ticks AS (SELECT * FROM decoded_ticks WHERE trade_time IS NOT NULL)
