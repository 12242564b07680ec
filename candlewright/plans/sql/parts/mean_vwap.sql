-- The plain mean of a group's VWAPs, rounded half away from zero.
sign(sum(CAST(vwap * 100 AS HUGEINT)))
    * ((2 * abs(sum(CAST(vwap * 100 AS HUGEINT))) + count(*)) // (2 * count(*))) / 100
