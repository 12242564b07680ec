WITH $upserted_bars
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, b.window_start) AS window_start,
    $rollup_values,
    bool_and(origin = 'inserted') AS is_new
FROM upserted b GROUP BY 1, 2 HAVING bool_or(origin <> 'kept')
