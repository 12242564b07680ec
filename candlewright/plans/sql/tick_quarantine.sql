WITH $ticks,
judged AS (
    SELECT *, concat_ws(',',
        if(contract_no IS NULL, 'contract_no', NULL), if(symbol IS NULL, 'symbol', NULL),
        if(buyer IS NULL, 'buyer', NULL), if(seller IS NULL, 'seller', NULL),
        if(quantity IS NULL, 'quantity', NULL), if(rate IS NULL, 'rate', NULL),
        if(amount IS NULL, 'amount', NULL), if(sector IS NULL, 'sector', NULL)) AS faulty
    FROM decoded_ticks
)
SELECT partition_no, msg_offset,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
         WHEN body IS NULL THEN 'not_json_object'
         WHEN (body ->> 'trade_time') IS NULL THEN 'no_time'
         WHEN trade_time IS NULL THEN 'bad_time'
         WHEN faulty <> '' THEN 'incomplete' END AS reason,
    reason <> 'incomplete' AS dropped,
    if(reason = 'incomplete', faulty, NULL) AS bad_fields
FROM judged WHERE reason IS NOT NULL
