WITH $checked_lines,
used AS (SELECT * FROM checked WHERE reason IS NULL),
$minute_bars_of_used
SELECT * FROM bars WHERE COLUMNS(*) IS NOT NULL
