/*judged_lines*/
SELECT row_number() OVER (ORDER BY region::BLOB, day_round, member::BLOB, log_file::BLOB, line_no)::BIGINT AS id,
       ts, level, contest, event, message, hash, is_vote, source, region, day_round::INTEGER AS round_no
FROM judged WHERE status = 'accepted'
