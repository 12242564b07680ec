WITH used AS (SELECT * FROM audit_trades),
$minute_bars_of_used,
compared AS (
    SELECT coalesce(s.symbol, t.symbol) AS symbol,
        coalesce(s.window_start, t.window_start) AS window_start,
        CASE WHEN s.window_start IS NULL THEN 'missing' WHEN t.window_start IS NULL THEN 'extra'
             ELSE 'different' END AS status,
        if(status = 'different', concat_ws(',',
            if(s.window_end IS DISTINCT FROM t.window_end, 'window_end', NULL),
            if(s.open IS DISTINCT FROM t.open, 'open', NULL),
            if(s.high IS DISTINCT FROM t.high, 'high', NULL),
            if(s.low IS DISTINCT FROM t.low, 'low', NULL),
            if(s.close IS DISTINCT FROM t.close, 'close', NULL),
            if(s.volume IS DISTINCT FROM t.volume, 'volume', NULL),
            if(s.turnover IS DISTINCT FROM t.turnover, 'turnover', NULL),
            if(s.trade_count IS DISTINCT FROM t.trade_count, 'trade_count', NULL),
            if(s.vwap IS DISTINCT FROM t.vwap, 'vwap', NULL),
            if(s.sector IS DISTINCT FROM t.sector, 'sector', NULL)), NULL) AS differing_fields,
        s.volume AS stored_volume, s.turnover AS stored_turnover,
        t.volume AS tape_volume, t.turnover AS tape_turnover
    FROM audit_bars s FULL JOIN bars t ON s.symbol = t.symbol AND s.window_start = t.window_start
)
FROM compared
WHERE status = 'missing' OR differing_fields <> '' OR status = 'extra'
    AND strftime(window_start, '%Y%m%d') IN (SELECT contract_no[:8] FROM audit_trades)
