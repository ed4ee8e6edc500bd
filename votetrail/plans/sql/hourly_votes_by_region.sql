SELECT region, round_no, hour(ts)::INTEGER AS hour, count(*)::BIGINT AS votes, count(DISTINCT source)::BIGINT AS machines
FROM machine_log WHERE is_vote GROUP BY ALL
