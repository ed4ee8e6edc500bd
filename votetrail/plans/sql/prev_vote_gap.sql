SELECT id, region, round_no, source, ts,
       lag(id) OVER w AS prev_id,
       lag(ts) OVER w AS prev_ts,
       date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts))::BIGINT AS gap_s
FROM machine_log
WHERE is_vote
WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
