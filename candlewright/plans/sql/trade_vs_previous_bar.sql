WITH $priced_trades,
used AS (SELECT *, date_trunc('minute', trade_time) AS minute_start FROM priced WHERE quantity > 0),
minutes AS (
    SELECT symbol, trade_date, minute_start,
        sum(CAST(rate * 100 AS HUGEINT) * quantity) / 100 / sum(quantity) AS vwap
    FROM used GROUP BY ALL
)
SELECT contract_no, u.symbol, trade_time, rate, m.minute_start AS reference_start,
    vwap AS reference_vwap,
    rate / vwap AS ratio
FROM used u ASOF LEFT JOIN minutes m
    ON u.symbol = m.symbol AND u.trade_date = m.trade_date AND u.minute_start > m.minute_start
