/*judged_lines*/
SELECT region, day_round::INTEGER AS round_no,
       row_number() OVER (PARTITION BY region, day_round ORDER BY member::BLOB, log_file::BLOB, line_no)::BIGINT AS id,
       member, log_file, line_no
FROM judged WHERE status = 'accepted'
