-- upserted: the bar history with the last valid message of each key applied.
$bar_updates,
winners AS (
    SELECT * EXCLUDE (msg_offset, sent_at, msg_value, body) FROM updates
    QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY msg_offset DESC) = 1
),
upserted AS (
    SELECT m.* EXCLUDE (ingested_at), 'kept' AS origin
    FROM minute_bars m ANTI JOIN winners USING (symbol, window_start)
    UNION ALL
    SELECT w.*, if(m.symbol IS NULL, 'inserted', 'updated')
    FROM winners w LEFT JOIN minute_bars m ON m.symbol = w.symbol
        AND m.window_start = w.window_start
)
