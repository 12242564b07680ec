SELECT contract_no, l.symbol, buyer, seller, quantity, rate,
    CAST(rate * 100 AS HUGEINT) * quantity / 100 AS amount, trade_time, l.sector
FROM trades t JOIN listings l
    ON l.symbol = translate(trim(t.symbol, ' '), 'abcdefghijklmnopqrstuvwxyz',
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE trade_time IS NOT NULL AND rate IS NOT NULL AND quantity IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY contract_no
    ORDER BY trade_time DESC, rate DESC, quantity DESC, l.symbol DESC,
        buyer DESC NULLS LAST, seller DESC NULLS LAST
) = 1
