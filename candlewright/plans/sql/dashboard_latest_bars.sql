SELECT CAST(row_number() OVER (ORDER BY window_start DESC, symbol) AS INT) AS row_no, symbol,
    window_start,
    round(open, 2) AS open, round(high, 2) AS high, round(low, 2) AS low, round(close, 2) AS close,
    volume, round(vwap, 2) AS vwap, sector
FROM minute_bars QUALIFY row_no <= 50
