SELECT region, source, count(DISTINCT member)::BIGINT AS members,
       count(DISTINCT (member, log_file))::BIGINT AS logs, count(*)::BIGINT AS lines
FROM log_lines
GROUP BY region, source
HAVING count(DISTINCT member) > 1
