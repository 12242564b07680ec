-- decoded_bars: every bar message with its well-typed fields. updates: the valid ones.
bar_bodies AS (
    SELECT *, CASE WHEN json_type(try(CAST(try(decode(msg_value)) AS JSON))) = 'OBJECT'
                   THEN try(decode(msg_value)) END AS body,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)' AS iso_time
    FROM bar_messages
),
decoded_bars AS (
    SELECT msg_offset, sent_at, msg_value, body,
        if(json_type(body, '/symbol') = 'VARCHAR', body ->> 'symbol', NULL) AS symbol,
        if(regexp_full_match(body ->> 'window_start', iso_time),
           make_timestamp(epoch_us(TRY_CAST(body ->> 'window_start' AS TIMESTAMPTZ)))
               + INTERVAL 345 MINUTE,
           NULL) AS window_start,
        if(regexp_full_match(body ->> 'window_end', iso_time),
           make_timestamp(epoch_us(TRY_CAST(body ->> 'window_end' AS TIMESTAMPTZ)))
               + INTERVAL 345 MINUTE,
           NULL) AS window_end,
        if(json_type(body, '/open') <> 'VARCHAR', TRY_CAST(body ->> 'open' AS DOUBLE), NULL)
            AS open,
        if(json_type(body, '/high') <> 'VARCHAR', TRY_CAST(body ->> 'high' AS DOUBLE), NULL)
            AS high,
        if(json_type(body, '/low') <> 'VARCHAR', TRY_CAST(body ->> 'low' AS DOUBLE), NULL) AS low,
        if(json_type(body, '/close') <> 'VARCHAR', TRY_CAST(body ->> 'close' AS DOUBLE), NULL)
            AS close,
        if(json_type(body, '/volume') LIKE '%INT', TRY_CAST(body ->> 'volume' AS BIGINT), NULL)
            AS volume,
        if(json_type(body, '/turnover') <> 'VARCHAR', TRY_CAST(body ->> 'turnover' AS DOUBLE), NULL)
            AS turnover,
        if(json_type(body, '/trade_count') LIKE '%INT',
           CAST(TRY_CAST(body ->> 'trade_count' AS INT) AS BIGINT), NULL) AS trade_count,
        if(json_type(body, '/vwap') <> 'VARCHAR', TRY_CAST(body ->> 'vwap' AS DOUBLE), NULL)
            AS vwap,
        if(json_type(body, '/sector') = 'VARCHAR', body ->> 'sector', NULL) AS sector
    FROM bar_bodies
),
updates AS (SELECT * FROM decoded_bars WHERE COLUMNS(*) IS NOT NULL)
