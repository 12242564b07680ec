WITH numbered AS (
    SELECT row_number() OVER (PARTITION BY CAST(trade_time AS DATE) ORDER BY trade_time,
        contract_no)
        AS sequence_no, contract_no, trade_time
    FROM trades WHERE trade_time IS NOT NULL
)
SELECT printf('%s-%06d', strftime(trade_time, '%Y%m%d'), sequence_no) AS new_contract_no, *
FROM numbered
