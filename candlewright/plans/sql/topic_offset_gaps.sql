SELECT partition_no, previous + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - previous - 1 AS missing_count
FROM (
    SELECT *, lag(msg_offset) OVER (PARTITION BY partition_no ORDER BY msg_offset) AS previous
    FROM tick_messages
)
WHERE msg_offset > previous + 1
