WITH judged AS (
    SELECT symbol, window_start, sector,
        open < low OR open > high OR close < low OR close > high AS price_range,
        open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 AS non_positive_price,
        volume <= 0 OR trade_count <= 0 AS no_volume,
        vwap < low OR vwap > high AS vwap_range,
        volume > 0 AND CAST(vwap * 100 AS HUGEINT) <> sign(turnover)
            * ((2 * abs(CAST(turnover * 100 AS HUGEINT)) + volume) // nullif(2 * volume, 0))
                AS vwap_mismatch,
        window_end <> window_start + INTERVAL 1 MINUTE AS bad_window,
        isodow(window_start) > 5
            OR CAST(window_start AS TIME) NOT BETWEEN TIME '11:00:00' AND TIME '15:00:00'
                AS off_session
    FROM minute_bars
)
SELECT symbol, window_start, rule_name, sector
FROM (UNPIVOT judged
    ON COLUMNS(* EXCLUDE (symbol, window_start, sector)) INTO NAME rule_name VALUE broken)
WHERE broken
