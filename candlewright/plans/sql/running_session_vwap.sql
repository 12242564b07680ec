SELECT symbol, window_start, CAST(sum(volume) OVER so_far AS BIGINT) AS session_volume,
    sum(CAST(turnover * 100 AS HUGEINT)) OVER so_far / 100 AS session_turnover,
    session_turnover / nullif(session_volume, 0) AS session_vwap,
    max(high) OVER so_far AS session_high, min(low) OVER so_far AS session_low
FROM minute_bars
WINDOW so_far AS (PARTITION BY symbol, CAST(window_start AS DATE) ORDER BY window_start)
