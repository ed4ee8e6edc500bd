/*judged_lines*/
SELECT region, source, member, log_file, line_no, text AS line, status AS reason
FROM judged WHERE status IN ('arity', 'timestamp', 'width')
