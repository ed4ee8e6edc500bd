SELECT region, round_no, contest, count(*)::BIGINT AS records, count(*) FILTER (WHERE is_vote)::BIGINT AS votes
FROM machine_log GROUP BY ALL
