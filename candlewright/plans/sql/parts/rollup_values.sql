-- The aggregates that merge a group of bars, aliased "b", into one.
arg_min(b.open, b.window_start) AS open,
max(b.high) AS high,
min(b.low) AS low,
arg_max(b.close, b.window_start) AS close,
CAST(sum(b.volume) AS BIGINT) AS volume,
sum(CAST(b.turnover * 100 AS HUGEINT)) / 100 AS turnover,
CAST(sum(b.trade_count) AS BIGINT) AS trade_count,
sum(CAST(b.turnover * 100 AS HUGEINT)) / 100 / nullif(sum(b.volume), 0) AS vwap,
arg_min(b.sector, b.window_start) AS sector
