WITH gaps AS (
  SELECT id, region, round_no, source, ts, lag(ts) OVER w AS prev_ts,
         date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts)) AS gap_s
  FROM machine_log WHERE is_vote
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
), med AS (
  SELECT region, round_no, source, quantile_disc(gap_s, 0.5) AS m FROM gaps WHERE gap_s IS NOT NULL GROUP BY ALL
), both_rounds AS (
  SELECT region, source, count(*) FILTER (WHERE is_vote AND round_no = 1) AS v1,
         count(*) FILTER (WHERE is_vote AND round_no = 2) AS v2
  FROM machine_log WHERE round_no IN (1, 2) GROUP BY region, source HAVING count(DISTINCT round_no) = 2
)
SELECT b.region, b.source, v1::BIGINT AS votes_r1, v2::BIGINT AS votes_r2,
       m1.m::BIGINT AS median_gap_r1, m2.m::BIGINT AS median_gap_r2, (v2 - v1)::BIGINT AS vote_change
FROM both_rounds b
LEFT JOIN med m1 ON m1.region = b.region AND m1.source = b.source AND m1.round_no = 1
LEFT JOIN med m2 ON m2.region = b.region AND m2.source = b.source AND m2.round_no = 2
