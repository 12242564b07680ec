WITH $ticks,
used AS (SELECT * FROM ticks),
$minute_bars_of_used
SELECT * FROM bars
