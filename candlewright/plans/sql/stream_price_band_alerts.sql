WITH $ticks
SELECT symbol, date_trunc('minute', trade_time) AS window_start, l.sector, base_price,
    count(*) AS breaches,
    min(rate) AS lowest_rate, max(rate) AS highest_rate, min(sent_at) AS first_seen
FROM ticks JOIN listings l USING (symbol)
WHERE rate < base_price / 2 OR rate > base_price * 2
GROUP BY ALL
