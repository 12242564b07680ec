WITH used AS (
    SELECT *, coalesce(CAST(amount * 100 AS HUGEINT), 0) AS cents FROM trades
    WHERE symbol IS NOT NULL AND quantity IS NOT NULL
),
sides(broker, symbol, shares_in, shares_out, cents_out, cents_in) AS (
    SELECT buyer, symbol, quantity, 0, cents, 0 FROM used
    UNION ALL
    SELECT seller, symbol, 0, quantity, 0, cents FROM used
)
SELECT broker, symbol, CAST(sum(shares_in) AS BIGINT) AS bought,
    CAST(sum(shares_out) AS BIGINT) AS sold,
    bought - sold AS net_quantity, sum(cents_out) / 100 AS paid, sum(cents_in) / 100 AS received,
    sum(cents_in - cents_out) / 100 AS net_cash, broker IN (SELECT broker FROM brokers) AS licensed
FROM sides WHERE broker IS NOT NULL GROUP BY broker, symbol
