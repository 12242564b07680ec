WITH $upserted_bars,
built AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, b.window_start) AS bucket, $rollup_values
    FROM minute_bars b GROUP BY 1, 2
),
expected AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, b.window_start) AS bucket, $rollup_values
    FROM upserted b GROUP BY 1, 2
)
SELECT symbol, bucket AS window_start, if(built.volume IS NULL, 'missing', 'different') AS problem,
    built.volume AS found_volume, expected.volume AS expected_volume
FROM (FROM expected EXCEPT FROM built) expected LEFT JOIN built USING (symbol, bucket)
WHERE (SELECT max(window_start) FROM upserted) - bucket
    NOT BETWEEN INTERVAL 10 MINUTE AND INTERVAL 1 HOUR
