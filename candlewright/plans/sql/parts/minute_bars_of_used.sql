-- bars: the one-minute bars of the trades in "used".
bars AS (
    SELECT symbol, date_trunc('minute', trade_time) AS window_start,
        date_trunc('minute', trade_time) + INTERVAL 1 MINUTE AS window_end,
        $bar_values
    FROM used WHERE trade_time IS NOT NULL GROUP BY 1, 2, 3
)
