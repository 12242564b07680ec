SELECT symbol, window_start,
    CAST(row_number() OVER (ORDER BY window_start DESC, symbol) AS INT) AS row_no,
    close, volume, turnover, vwap
FROM minute_bars
WHERE sector = 'Retail Lending'
    AND window_start >= (SELECT max(window_start) - INTERVAL 30 MINUTE FROM minute_bars)
