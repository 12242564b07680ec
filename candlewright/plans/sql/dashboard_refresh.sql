WITH $last_hour,
entries(panel, row_no, label, bar_time, figure) AS (
    SELECT 'candles', row_number() OVER (ORDER BY window_start), symbol, window_start, close
    FROM recent WHERE symbol = 'ZQRT'
    UNION ALL
    SELECT 'volume', row_number() OVER (ORDER BY window_start), symbol, window_start, volume
    FROM recent WHERE symbol = 'ZQRT'
    UNION ALL
    SELECT 'health', 1, NULL, max(window_start), count(*) FROM minute_bars
    UNION ALL
    SELECT 'sector_vwap', row_number() OVER (ORDER BY mean DESC, sector), sector, NULL, mean
    FROM (SELECT sector,
              $mean_vwap AS mean
          FROM recent GROUP BY sector)
    UNION ALL
    SELECT 'top_turnover', row_number() OVER (ORDER BY cents DESC, symbol, sector) AS n, symbol,
        NULL, cents / 100
    FROM (SELECT symbol, sector,
        sum(CAST(turnover * 100 AS HUGEINT)) AS cents FROM recent GROUP BY ALL)
    QUALIFY n <= 10
    UNION ALL
    SELECT 'latest', row_number() OVER (ORDER BY window_start DESC, symbol) AS n, symbol,
        window_start, close
    FROM minute_bars QUALIFY n <= 50
    UNION ALL
    SELECT 'symbols', row_number() OVER (ORDER BY symbol), symbol, NULL, NULL FROM minute_bars
    GROUP BY symbol
)
SELECT * REPLACE (CAST(row_no AS INT) AS row_no) FROM entries
