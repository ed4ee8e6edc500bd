SELECT region, member, log_file, line_no, count(*)::BIGINT AS copies, (min(line) = max(line)) AS identical
FROM log_lines
GROUP BY region, member, log_file, line_no
HAVING count(*) > 1
