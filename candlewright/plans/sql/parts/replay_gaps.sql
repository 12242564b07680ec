-- gaps: the nine-field lines with the microseconds since the line before and since the start.
$checked_lines,
timed AS (
    SELECT file_name, line_no,
        if(regexp_full_match(f[8], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{1,6}'),
           epoch_us(TRY_CAST(f[8] AS TIMESTAMP)), NULL) AS micros
    FROM checked WHERE has_nine
),
steps AS (
    SELECT *,
        greatest(micros - lag(micros) OVER (PARTITION BY file_name ORDER BY line_no), 0) AS gap
    FROM timed
),
gaps AS (SELECT *, sum(gap) OVER (PARTITION BY file_name ORDER BY line_no) AS elapsed FROM steps)
