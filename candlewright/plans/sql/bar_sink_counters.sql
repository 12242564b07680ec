WITH $bar_updates,
effects AS (
    SELECT msg_offset,
        m.symbol IS NULL AND msg_offset = min(msg_offset) OVER (PARTITION BY u.symbol,
            u.window_start) AS is_insert
    FROM updates u LEFT JOIN minute_bars m ON m.symbol = u.symbol
        AND m.window_start = u.window_start
)
SELECT date_trunc('minute', sent_at) AS sent_minute, count(*) FILTER (is_insert) AS inserts,
    count(*) FILTER (NOT is_insert) AS updates, count(*) - count(is_insert) AS rejected,
    count(is_insert) / 60 AS rows_per_second,
    CAST(sum(count(is_insert)) OVER (ORDER BY sent_minute) AS BIGINT) AS total_upserted
FROM bar_messages LEFT JOIN effects USING (msg_offset) GROUP BY 1
