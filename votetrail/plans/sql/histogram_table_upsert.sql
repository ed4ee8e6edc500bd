WITH morning AS (
  SELECT region, round_no,
         date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts)) AS gap_s
  FROM machine_log
  WHERE is_vote AND round_no = 1 AND hour(ts) < 12
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
), whole AS (
  SELECT region, round_no,
         date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts)) AS gap_s
  FROM machine_log
  WHERE is_vote
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
)
SELECT region, round_no, coalesce(gap_s, -1)::BIGINT AS gap_s, count(*)::BIGINT AS frequency
FROM morning WHERE region <> 'SP'
GROUP BY region, round_no, coalesce(gap_s, -1)
UNION ALL
SELECT region, round_no, coalesce(gap_s, -1)::BIGINT AS gap_s, count(*)::BIGINT AS frequency
FROM whole WHERE (region = 'SP' AND round_no = 1) OR round_no = 2
GROUP BY region, round_no, coalesce(gap_s, -1)
