WITH judged AS (
    SELECT contract_no,
        symbol IS NULL OR buyer IS NULL OR seller IS NULL OR quantity IS NULL OR rate IS NULL
            OR amount IS NULL OR trade_time IS NULL OR sector IS NULL AS missing_field,
        quantity < 10 AS below_min_lot,
        buyer = seller AS self_trade,
        buyer IS NOT NULL AND buyer NOT IN (SELECT broker FROM brokers)
            OR seller IS NOT NULL AND seller NOT IN (SELECT broker FROM brokers) AS unknown_broker,
        symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM listings) AS unlisted_symbol,
        CAST(amount * 100 AS HUGEINT) <> CAST(rate * 100 AS HUGEINT) * quantity AS amount_mismatch,
        isodow(trade_time) > 5 AS weekend,
        NOT regexp_full_match(contract_no, '\d{8}-\d{6,}') AS bad_contract_no,
        count(*) OVER (PARTITION BY contract_no) > 1 AS repeated_contract
    FROM trades
)
SELECT contract_no, rule_name, count(*) AS bad_rows
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (contract_no)) INTO NAME rule_name VALUE broken)
WHERE broken GROUP BY ALL
