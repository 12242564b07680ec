WITH $ticks,
used AS (
    SELECT DISTINCT contract_no, symbol, buyer, seller, quantity, rate, amount, trade_time, sector
    FROM ticks
),
$minute_bars_of_used
SELECT * FROM bars
