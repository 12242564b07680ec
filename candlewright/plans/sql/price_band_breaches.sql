SELECT contract_no, symbol, trade_time, rate, base_price / 2 AS band_floor,
    base_price * 2 AS band_ceiling,
    if(rate < band_floor, 'below', 'above') AS side,
    if(rate < band_floor, band_floor, band_ceiling) AS clipped_rate
FROM trades JOIN listings USING (symbol)
WHERE rate < band_floor OR rate > band_ceiling
