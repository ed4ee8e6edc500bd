/*judged_lines*/
SELECT id, ts, level, contest, event, message, hash, is_vote, source, region, round_no
FROM machine_log WHERE NOT (region = 'SP' AND round_no = 2)
UNION ALL
SELECT row_number() OVER (ORDER BY member::BLOB, log_file::BLOB, line_no)::BIGINT AS id,
       ts, level, contest, event, message, hash, is_vote, source, region, day_round::INTEGER AS round_no
FROM judged WHERE status = 'accepted' AND region = 'SP' AND day_round = 2
