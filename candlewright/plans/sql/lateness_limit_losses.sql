WITH $slotted_ticks,
limits AS (SELECT 60 * unnest([0, 1, 2, 5, 10, 20, 30, 60, 240, 1440]) AS limit_seconds)
SELECT limit_seconds, count(trade_time) AS late_ticks,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS lost_volume,
    count(DISTINCT (symbol, window_start)) FILTER (trade_time IS NOT NULL) AS short_bars,
    count(trade_time) / (SELECT nullif(count(*), 0) FROM ticks) AS late_share
FROM limits LEFT JOIN slotted
    ON window_start + INTERVAL 1 MINUTE
        <= watermark + INTERVAL 10 MINUTE - to_seconds(limit_seconds)
GROUP BY limit_seconds
