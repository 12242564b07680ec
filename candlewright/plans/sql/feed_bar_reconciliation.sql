WITH $ticks,
covered AS (
    SELECT strftime(sent_at, '%Y%m%d') FROM tick_messages
    INTERSECT SELECT contract_no[:8] FROM trades
),
official AS (
    SELECT symbol, date_trunc('minute', trade_time) AS window_start, $bar_values
    FROM trades WHERE strftime(trade_time, '%Y%m%d') IN (FROM covered) GROUP BY 1, 2
),
live AS (
    SELECT symbol, date_trunc('minute', trade_time) AS window_start, $bar_values
    FROM ticks WHERE strftime(trade_time, '%Y%m%d') IN (FROM covered) GROUP BY 1, 2
)
SELECT coalesce(l.symbol, o.symbol) AS symbol,
    coalesce(l.window_start, o.window_start) AS window_start,
    CASE WHEN l.window_start IS NULL THEN 'missing' WHEN o.window_start IS NULL THEN 'extra'
         ELSE 'different' END AS problem,
    l.volume AS found_volume, o.volume AS expected_volume
FROM (FROM live EXCEPT FROM official) l
FULL JOIN (FROM official EXCEPT FROM live) o
    ON l.symbol IS NOT DISTINCT FROM o.symbol AND l.window_start = o.window_start
