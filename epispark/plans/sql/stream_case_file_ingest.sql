SELECT file_name,
    count(*) FILTER (NOT skipped AND sound) AS accepted_lines,
    count(*) FILTER (NOT skipped AND NOT sound) AS rejected_lines,
    count(*) FILTER (skipped) AS skipped_lines
FROM (SELECT *, line_no = 1 OR line_text = '' AS skipped FROM split_lines)
GROUP BY ALL
