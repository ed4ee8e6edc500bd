SELECT region, round_no, date_trunc('minute', ts) AS minute, count(*)::BIGINT AS votes
FROM machine_log WHERE is_vote GROUP BY ALL
