WITH gaps AS (
  SELECT region, round_no,
         date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts)) AS gap_s
  FROM machine_log
  WHERE is_vote
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
)
SELECT region, round_no, coalesce(gap_s, -1)::BIGINT AS gap_s, count(*)::BIGINT AS frequency
FROM gaps
GROUP BY region, round_no, coalesce(gap_s, -1)
