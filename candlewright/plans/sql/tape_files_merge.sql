WITH $checked_lines,
delivered AS (
    SELECT contract_no, symbol, buyer, seller, quantity, rate, amount, trade_time, sector
    FROM checked WHERE reason IS NULL AND contract_no IS NOT NULL AND trade_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contract_no ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS origin FROM trades ANTI JOIN delivered USING (contract_no)
UNION ALL
SELECT *, if(contract_no IN (SELECT contract_no FROM trades), 'replaced', 'added') FROM delivered
