SELECT nullif(contract_no, '') AS contract_no, nullif(symbol, '') AS symbol, buyer, seller,
    quantity,
    rate, amount, strftime(trade_time, '%Y-%m-%d %H:%M:%S.%g') AS trade_time,
    nullif(sector, '') AS sector
FROM trades
