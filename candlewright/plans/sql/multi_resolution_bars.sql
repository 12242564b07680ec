WITH widened AS (
    SELECT *, time_bucket(to_minutes(width_minutes), window_start) AS bucket
    FROM (SELECT *, unnest([15, 60, 1440]) AS width_minutes FROM minute_bars)
)
SELECT width_minutes, symbol, bucket AS window_start, bucket - INTERVAL 345 MINUTE AS start_utc,
    $rollup_values
FROM widened b GROUP BY width_minutes, symbol, bucket
