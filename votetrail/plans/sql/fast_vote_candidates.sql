WITH gaps AS (
  SELECT id, region, round_no, source, ts, lag(id) OVER w AS prev_id,
         date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts)) AS gap_s
  FROM machine_log
  WHERE is_vote
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
)
SELECT id, region, round_no, source, ts, prev_id, gap_s::BIGINT AS gap_s
FROM gaps WHERE gap_s BETWEEN 0 AND 10
