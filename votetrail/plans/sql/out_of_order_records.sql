WITH p AS (
  SELECT id, region, round_no, source, ts, lag(id) OVER w AS prev_id, lag(ts) OVER w AS prev_ts
  FROM machine_log WINDOW w AS (PARTITION BY region, round_no, source ORDER BY id)
)
SELECT id, region, round_no, source, ts, prev_id, prev_ts,
       date_diff('second', date_trunc('second', ts), date_trunc('second', prev_ts))::BIGINT AS back_s
FROM p WHERE ts < prev_ts
