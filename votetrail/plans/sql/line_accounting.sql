/*judged_lines*/
SELECT region, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE status = 'accepted' AND day_round = 1)::BIGINT AS accepted_r1,
       count(*) FILTER (WHERE status = 'accepted' AND day_round = 2)::BIGINT AS accepted_r2,
       count(*) FILTER (WHERE status IN ('arity', 'timestamp', 'width'))::BIGINT AS rejected,
       count(*) FILTER (WHERE status = 'other_day')::BIGINT AS other_day,
       count(*) FILTER (WHERE status = 'accepted' AND day_round = 1 AND is_vote)::BIGINT AS votes_r1,
       count(*) FILTER (WHERE status = 'accepted' AND day_round = 2 AND is_vote)::BIGINT AS votes_r2
FROM judged GROUP BY region
