SELECT count(*) AS total_records, count(DISTINCT symbol) AS active_symbols,
    max(window_start) AS last_update,
    CASE WHEN count(*) >= 1000 THEN 'green' WHEN count(*) >= 100 THEN 'yellow' ELSE 'red' END
        AS records_level,
    if(count(DISTINCT symbol) >= 1, 'green', 'red') AS symbols_level
FROM minute_bars
