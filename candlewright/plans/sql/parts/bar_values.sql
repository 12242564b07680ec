-- The aggregates that make a bar of a group of trades, with a VWAP rounded half away from zero.
first(rate ORDER BY trade_time, contract_no NULLS FIRST, rate NULLS FIRST) AS open,
max(rate) AS high,
min(rate) AS low,
last(rate ORDER BY trade_time, contract_no NULLS FIRST, rate NULLS FIRST) AS close,
CAST(sum(quantity) AS BIGINT) AS volume,
sum(CAST(amount * 100 AS HUGEINT)) / 100 AS turnover,
count(*) AS trade_count,
sign(sum(CAST(amount * 100 AS HUGEINT))) * sign(sum(quantity))
    * ((2 * abs(sum(CAST(amount * 100 AS HUGEINT))) + abs(sum(quantity)))
       // nullif(2 * abs(sum(quantity)), 0)) / 100 AS vwap,
first(sector ORDER BY trade_time, contract_no NULLS FIRST, rate NULLS FIRST, sector NULLS FIRST)
    AS sector
