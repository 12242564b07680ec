WITH used AS (SELECT * FROM trades),
$minute_bars_of_used
SELECT *, symbol IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL AND vwap IS NOT NULL
    AND sector IS NOT NULL AS storable
FROM bars
