SELECT region, round_no, event, level, count(*)::BIGINT AS records, count(DISTINCT source)::BIGINT AS machines
FROM machine_log GROUP BY ALL
