WITH $priced_trades,
lots AS (
    SELECT symbol, trade_time, contract_no, quantity, CAST(rate * 100 AS HUGEINT) AS cents,
        unnest([buyer, seller]) AS broker, unnest([1, -1]) AS direction
    FROM priced WHERE quantity > 0 AND buyer <> seller
),
queued AS (
    SELECT *,
        sum(quantity) OVER (PARTITION BY broker, symbol, direction ORDER BY trade_time, contract_no,
            cents
                            ROWS UNBOUNDED PRECEDING) - quantity AS ahead,
        least(sum(if(direction = 1, quantity, 0)) OVER account,
              sum(if(direction = -1, quantity, 0)) OVER account) AS pairs
    FROM lots WINDOW account AS (PARTITION BY broker, symbol)
),
split_lots AS (SELECT *, greatest(least(pairs - ahead, quantity), 0) AS paired FROM queued)
SELECT broker, symbol, CAST(max(pairs) AS BIGINT) AS matched_quantity,
    sum(-direction * paired * cents) / 100 AS realized_profit,
    CAST(sum(direction * quantity) AS BIGINT) AS open_quantity,
    sum((quantity - paired) * cents) / 100 AS open_cost
FROM split_lots GROUP BY broker, symbol
