SELECT region, source, min(round_no)::INTEGER AS round_no, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE is_vote)::BIGINT AS votes
FROM machine_log WHERE round_no IN (1, 2)
GROUP BY region, source HAVING count(DISTINCT round_no) = 1
