WITH watches AS (
    SELECT DISTINCT CAST(sent_at AS DATE) AS day,
        greatest(day + TIME '11:00', min(sent_at) OVER ()) AS first_watched,
        least(day + TIME '15:00', max(sent_at) OVER ()) AS last_watched
    FROM tick_messages QUALIFY isodow(sent_at) <= 5 AND first_watched < last_watched
),
events AS (
    SELECT partition_no, day, sent_at AS moment
    FROM tick_messages JOIN watches ON sent_at BETWEEN first_watched AND last_watched
    UNION ALL
    SELECT partition_no, day, unnest([first_watched, last_watched])
    FROM (SELECT DISTINCT partition_no FROM tick_messages), watches
),
spells AS (
    SELECT partition_no,
        lag(moment) OVER (PARTITION BY partition_no, day ORDER BY moment) AS silent_since,
        moment AS resumed_at
    FROM events
)
SELECT *, epoch_ms(resumed_at) - epoch_ms(silent_since) AS silent_ms
FROM spells WHERE silent_ms > 120000
