/*judged_lines*/
SELECT region, status AS reason, count(*)::BIGINT AS rejects,
       count(DISTINCT (member, log_file))::BIGINT AS logs, count(DISTINCT source)::BIGINT AS sources
FROM judged WHERE status IN ('arity', 'timestamp', 'width')
GROUP BY region, status
