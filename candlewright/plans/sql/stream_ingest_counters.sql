WITH $ticks
SELECT partition_no, count(*) AS messages, count(trade_time) AS ticks,
    count(*) - count(trade_time) AS dropped,
    CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
    count(*) / sum(count(*)) OVER () AS share
FROM decoded_ticks GROUP BY partition_no
