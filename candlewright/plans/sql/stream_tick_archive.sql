WITH $ticks
SELECT * EXCLUDE (sent_at, msg_key, msg_value, body), CAST(trade_time AS DATE) AS trade_date
FROM ticks
