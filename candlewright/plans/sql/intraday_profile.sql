WITH binned AS (
    SELECT least((hour(trade_time) - 11) * 12 + minute(trade_time) // 5, 47) AS bin_no, quantity,
        contract_no
    FROM trades WHERE CAST(trade_time AS TIME) BETWEEN TIME '11:00:00' AND TIME '15:00:00'
)
SELECT CAST(bin_no AS INT) AS bin_no, bin_no / 48 AS session_fraction,
    count(contract_no) AS trade_count,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS volume,
    count(contract_no) / nullif((SELECT count(*) FROM binned), 0) AS trade_share
FROM range(48) AS bins(bin_no) LEFT JOIN binned USING (bin_no) GROUP BY bin_no
