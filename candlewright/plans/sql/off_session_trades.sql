WITH timed AS (
    SELECT *, date_diff('millisecond', CAST(trade_time AS DATE) + TIME '11:00:00', trade_time)
        AS since_open
    FROM trades
)
SELECT contract_no, symbol, trade_time, amount,
    CASE WHEN isodow(trade_time) > 5 THEN 'weekend' WHEN since_open < 0 THEN 'before_open'
         WHEN since_open > 14400000 THEN 'after_close' END AS reason,
    CASE reason WHEN 'before_open' THEN -since_open
        WHEN 'after_close' THEN since_open - 14400000 END
        AS outside_ms
FROM timed WHERE reason IS NOT NULL
