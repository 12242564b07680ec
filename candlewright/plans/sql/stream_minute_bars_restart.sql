WITH $ticks,
cut AS (SELECT CAST(max(sent_at) AS DATE) + TIME '13:00:00' AS cut_time FROM tick_messages),
first_run AS (SELECT * FROM ticks WHERE sent_at < (SELECT cut_time FROM cut)),
used AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT * FROM ticks
    WHERE sent_at >= (SELECT cut_time FROM cut)
        AND (date_trunc('minute', trade_time) + INTERVAL 1 MINUTE
             <= (SELECT max(trade_time) - INTERVAL 10 MINUTE FROM first_run)) IS NOT TRUE
),
$minute_bars_of_used
SELECT * FROM bars
