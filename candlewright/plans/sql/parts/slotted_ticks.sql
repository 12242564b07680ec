-- slotted: the ticks with their minute, their ten-second slot and that slot's watermark.
$ticks,
arrivals AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, sent_at) AS slot_start,
        date_trunc('minute', trade_time) AS window_start
    FROM ticks
),
watermarks AS (
    SELECT slot_start,
        max(max(trade_time)) OVER (ORDER BY slot_start ROWS BETWEEN UNBOUNDED PRECEDING
            AND 1 PRECEDING)
            - INTERVAL 10 MINUTE AS watermark
    FROM arrivals GROUP BY slot_start
),
slotted AS (
    SELECT *, window_start + INTERVAL 1 MINUTE <= watermark AS is_late
    FROM arrivals JOIN watermarks USING (slot_start)
)
