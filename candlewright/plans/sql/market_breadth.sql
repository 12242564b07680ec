WITH standings AS (
    SELECT window_start, sign(close - first(open) OVER own_day) AS standing,
        coalesce(lead(window_start) OVER own_day, CAST(window_start AS DATE) + INTERVAL 1 DAY)
            AS ends
    FROM minute_bars
    WINDOW own_day AS (PARTITION BY symbol, CAST(window_start AS DATE) ORDER BY window_start)
),
minutes AS (SELECT DISTINCT window_start FROM minute_bars)
SELECT m.window_start, count(*) FILTER (standing > 0) AS advancing,
    count(*) FILTER (standing < 0) AS declining, count(*) FILTER (standing = 0) AS unchanged
FROM minutes m JOIN standings s ON s.window_start <= m.window_start AND m.window_start < s.ends
GROUP BY m.window_start
