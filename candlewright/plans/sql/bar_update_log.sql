WITH $slotted_ticks,
versions AS (SELECT DISTINCT symbol, window_start, slot_start FROM slotted)
SELECT v.symbol, v.window_start, v.slot_start, CAST(count(DISTINCT t.slot_start) AS INT) AS version,
    $bar_values
FROM versions v JOIN slotted t
    ON t.symbol IS NOT DISTINCT FROM v.symbol AND t.window_start = v.window_start
        AND t.slot_start <= v.slot_start
GROUP BY v.symbol, v.window_start, v.slot_start
