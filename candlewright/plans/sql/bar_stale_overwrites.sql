WITH $bar_updates
SELECT symbol, window_start, count(*) AS versions, max(msg_offset) AS final_offset,
    last(msg_offset ORDER BY trade_count, msg_offset) AS fullest_offset,
    max(trade_count) - arg_max(trade_count, msg_offset) AS lost_trades,
    last(volume ORDER BY trade_count, msg_offset) - arg_max(volume, msg_offset) AS lost_volume
FROM updates GROUP BY symbol, window_start HAVING lost_trades > 0
