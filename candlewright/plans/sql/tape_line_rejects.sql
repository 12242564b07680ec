WITH $checked_lines
SELECT file_name, line_no, reason, line_text FROM checked WHERE reason IS NOT NULL
