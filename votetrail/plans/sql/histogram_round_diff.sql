WITH gaps AS (
  SELECT region, round_no,
         coalesce(date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts)), -1) AS gap_s
  FROM machine_log
  WHERE is_vote
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
)
SELECT region, gap_s::BIGINT AS gap_s,
       count(*) FILTER (WHERE round_no = 1)::BIGINT AS freq_r1,
       count(*) FILTER (WHERE round_no = 2)::BIGINT AS freq_r2,
       (count(*) FILTER (WHERE round_no = 2) - count(*) FILTER (WHERE round_no = 1))::BIGINT AS diff
FROM gaps
GROUP BY region, gap_s
