WITH RECURSIVE $replay_gaps,
due AS MATERIALIZED (
    SELECT file_name, CAST(elapsed // 1000000000 AS BIGINT) AS batch_no, count(*) AS lines,
        lead(batch_no) OVER (PARTITION BY file_name ORDER BY batch_no) AS next_batch
    FROM gaps GROUP BY 1, 2
),
queue(file_name, batch_no, lines, next_batch, backlog) AS (
    SELECT *, greatest(lines - 10000, 0) FROM due WHERE batch_no = 0
    UNION ALL
    SELECT b.*,
        greatest(greatest(backlog - 10000 * (b.batch_no - q.batch_no - 1), 0) + b.lines - 10000, 0)
    FROM queue q JOIN due b ON b.file_name = q.file_name AND b.batch_no = q.next_batch
),
batches AS (
    SELECT file_name, batch_no + later AS batch_no, if(later = 0, lines, 0) AS lines,
        greatest(backlog - 10000 * later, 0) AS backlog
    FROM (
        SELECT *,
            unnest(range(coalesce(next_batch - batch_no, 1 + (backlog + 9999) // 10000))) AS later
        FROM queue
    )
)
SELECT file_name, batch_no, lines, lines / 10 AS messages_per_second,
    100 * sum(lines) OVER (PARTITION BY file_name ORDER BY batch_no)
        / sum(lines) OVER (PARTITION BY file_name) AS percent_done,
    backlog
FROM batches
