WITH grid AS (
    SELECT symbol, unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE))
        AS minute_start
    FROM minute_bars GROUP BY symbol, CAST(window_start AS DATE)
),
matched AS (
    SELECT b.*, minute_start, minute_start > window_start AS filled
    FROM grid g ASOF JOIN minute_bars b ON g.symbol = b.symbol AND minute_start >= window_start
)
SELECT symbol, minute_start AS window_start, if(filled, close, open) AS open,
    if(filled, close, high) AS high,
    if(filled, close, low) AS low, close, if(filled, 0, volume) AS volume, filled
FROM matched
