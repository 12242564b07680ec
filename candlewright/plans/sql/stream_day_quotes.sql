WITH $ticks,
today AS (
    SELECT *, CAST(trade_time AS DATE) AS trade_date FROM ticks
    WHERE symbol IS NOT NULL AND rate > 0
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
)
SELECT symbol, trade_date, max(trade_time) AS last_time,
    last(rate ORDER BY trade_time, contract_no NULLS FIRST, rate) AS last_rate,
    first(rate ORDER BY trade_time, contract_no NULLS FIRST, rate) AS day_open,
    max(rate) AS day_high, min(rate) AS day_low,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS day_volume, count(*) AS day_trades
FROM today GROUP BY symbol, trade_date
