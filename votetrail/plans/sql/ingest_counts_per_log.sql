/*judged_lines*/
SELECT region, member, log_file, source, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE status = 'accepted' AND day_round = 1)::BIGINT AS accepted_r1,
       count(*) FILTER (WHERE status = 'accepted' AND day_round = 2)::BIGINT AS accepted_r2,
       count(*) FILTER (WHERE status = 'arity')::BIGINT AS rejected_arity,
       count(*) FILTER (WHERE status = 'timestamp')::BIGINT AS rejected_timestamp,
       count(*) FILTER (WHERE status = 'width')::BIGINT AS rejected_width,
       count(*) FILTER (WHERE status = 'other_day')::BIGINT AS other_day
FROM judged GROUP BY region, member, log_file, source
