WITH $bar_updates,
polls AS (
    SELECT date_trunc('hour', sent_at) AS poll_hour, max(msg_offset) AS last_offset
    FROM bar_messages GROUP BY 1
),
versions AS (
    SELECT msg_offset, symbol, window_start, close, turnover, vwap, sector FROM updates
    UNION ALL
    SELECT NULL, symbol, window_start, close, turnover, vwap, sector FROM minute_bars
),
states AS (
    FROM polls JOIN versions ON coalesce(msg_offset <= last_offset, true)
    QUALIFY row_number() OVER (
        PARTITION BY poll_hour, symbol, window_start ORDER BY msg_offset DESC NULLS LAST) = 1
),
recent AS (
    FROM states
    QUALIFY window_start >= max(window_start) OVER (PARTITION BY poll_hour) - INTERVAL 1 HOUR
),
health AS (
    SELECT poll_hour, last_offset, count(symbol) AS total_records,
        count(DISTINCT symbol) AS active_symbols, max(window_start) AS last_update
    FROM polls LEFT JOIN states USING (poll_hour, last_offset) GROUP BY 1, 2
),
charts AS (
    SELECT poll_hour, count(*) AS candles, arg_max(close, window_start) AS last_close
    FROM recent WHERE symbol = 'ZQRT' GROUP BY 1
),
leaders AS (
    SELECT poll_hour, symbol AS top_symbol,
        sum(CAST(turnover * 100 AS HUGEINT)) / 100 AS top_turnover
    FROM recent GROUP BY poll_hour, symbol, sector
    QUALIFY row_number() OVER (PARTITION BY poll_hour ORDER BY top_turnover DESC, symbol) = 1
),
sectors AS (
    SELECT poll_hour, sector AS top_sector, $mean_vwap AS top_avg_vwap
    FROM recent GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY poll_hour ORDER BY top_avg_vwap DESC, sector) = 1
)
SELECT * REPLACE (coalesce(candles, 0) AS candles)
FROM health
LEFT JOIN charts USING (poll_hour) LEFT JOIN leaders USING (poll_hour)
LEFT JOIN sectors USING (poll_hour)
