WITH RECURSIVE numbered AS (
    SELECT symbol, window_start, close,
        row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS n
    FROM minute_bars
),
smoothed(symbol, window_start, close, n, ema_12, ema_26, gain, loss) AS (
    SELECT *, close, close, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE) FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.*, ema_12 + (b.close - ema_12) * 2 / 13, ema_26 + (b.close - ema_26) * 2 / 27,
        gain + (greatest(b.close - s.close, 0) - gain) / 14,
        loss + (greatest(s.close - b.close, 0) - loss) / 14
    FROM smoothed s JOIN numbered b ON b.symbol = s.symbol AND b.n = s.n + 1
)
SELECT symbol, window_start, ema_12, ema_26,
    if(n > 14, 100 * gain / nullif(gain + loss, 0), NULL) AS rsi_14
FROM smoothed
