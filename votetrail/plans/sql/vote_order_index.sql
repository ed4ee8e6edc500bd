SELECT region, round_no, source, min(pos) AS first_pos, max(pos) AS last_pos, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, row_number() OVER (PARTITION BY region, round_no ORDER BY source, ts, id) AS pos FROM machine_log WHERE is_vote)
GROUP BY region, round_no, source
