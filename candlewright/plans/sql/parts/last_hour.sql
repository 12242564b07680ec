-- recent: the bars of the hour up to the newest one.
recent AS (
    SELECT * FROM minute_bars
    WHERE window_start >= (SELECT max(window_start) - INTERVAL 1 HOUR FROM minute_bars)
)
