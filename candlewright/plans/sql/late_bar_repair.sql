WITH $slotted_ticks
SELECT symbol, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
    $bar_values,
    count(*) FILTER (is_late) AS late_ticks
FROM slotted GROUP BY symbol, window_start HAVING late_ticks > 0
