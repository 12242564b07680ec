WITH $bar_updates,
refused AS (
    SELECT *,
        ['symbol', 'window_start', 'window_end', 'open', 'high', 'low', 'close', 'volume',
            'turnover',
         'trade_count', 'vwap', 'sector'] AS required,
        [name FOR name IN required IF NOT list_contains(json_keys(body), name)][1] AS absent,
        required[list_position(
            [symbol IS NULL, window_start IS NULL, window_end IS NULL, open IS NULL, high IS NULL,
                low IS NULL,
             close IS NULL, volume IS NULL, turnover IS NULL, trade_count IS NULL, vwap IS NULL,
             sector IS NULL],
            true)] AS unreadable
    FROM decoded_bars ANTI JOIN updates USING (msg_offset)
)
SELECT msg_offset,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
         WHEN try(decode(msg_value)) IS NULL THEN 'not_utf8'
         WHEN body IS NULL THEN 'not_json_object'
         WHEN absent IS NOT NULL THEN 'missing_field' ELSE 'bad_value' END AS reason,
    if(body IS NULL, NULL, coalesce(absent, unreadable)) AS field_name
FROM refused
