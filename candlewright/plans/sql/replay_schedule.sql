WITH $replay_gaps
SELECT file_name, line_no, gap / 1e6 AS gap_seconds, gap / 1e8 AS wait_seconds,
    elapsed / 1e8 AS due_seconds
FROM gaps
