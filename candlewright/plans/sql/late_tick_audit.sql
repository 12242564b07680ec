WITH $slotted_ticks
SELECT partition_no, msg_offset, symbol, quantity, trade_time, watermark,
    date_diff('millisecond', trade_time, watermark) AS behind_ms
FROM slotted WHERE is_late
