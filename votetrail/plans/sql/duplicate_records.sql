SELECT min(id) AS first_id, count(*)::BIGINT AS copies, region, round_no, source, ts, event, message
FROM machine_log
GROUP BY region, round_no, ts, level, contest, event, message, hash, source
HAVING count(*) >= 2
