SELECT symbol, max(trade_time) AS last_time,
    last(rate ORDER BY trade_time, contract_no, rate) FILTER (rate IS NOT NULL) AS last_rate,
    last(quantity ORDER BY trade_time, contract_no, quantity) FILTER (quantity IS NOT NULL)
        AS last_quantity,
    last(sector ORDER BY trade_time, contract_no, sector) FILTER (sector IS NOT NULL) AS last_sector
FROM trades WHERE symbol IS NOT NULL AND trade_time IS NOT NULL GROUP BY symbol
