WITH runs AS (
WITH gaps AS (
  SELECT id, region, round_no, source, ts, lag(id) OVER w AS prev_id, lag(ts) OVER w AS prev_ts,
         row_number() OVER w AS pos,
         date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts)) AS gap_s
  FROM machine_log
  WHERE is_vote
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
), cands AS (
  SELECT *, pos - row_number() OVER (PARTITION BY region, round_no, source ORDER BY ts, id) AS grp
  FROM gaps WHERE gap_s BETWEEN 0 AND 10
)
SELECT region, round_no, source,
       arg_min(id, pos) AS first_id, arg_min(prev_id, pos) AS anchor_id, arg_min(prev_ts, pos) AS anchor_ts,
       max(ts) AS last_ts, count(*)::BIGINT AS candidates, (count(*) + 1)::BIGINT AS votes,
       min(gap_s)::BIGINT AS min_gap, max(gap_s)::BIGINT AS max_gap
FROM cands
GROUP BY region, round_no, source, grp
HAVING count(*) >= 6
), vote_gaps AS (
SELECT id, region, round_no, source, ts,
       lag(id) OVER w AS prev_id,
       lag(ts) OVER w AS prev_ts,
       date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts))::BIGINT AS gap_s
FROM machine_log
WHERE is_vote
WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
), machines AS (
  SELECT region, round_no, source, count(*) AS m, count(*) FILTER (gap_s BETWEEN 0 AND 10) AS fast
  FROM vote_gaps WHERE gap_s IS NOT NULL GROUP BY ALL
), rates AS (
  SELECT region, round_no, sum(m)::BIGINT AS gaps, sum(fast)::BIGINT AS fast_gaps, sum(fast) / sum(m) AS p
  FROM machines GROUP BY ALL
), chance AS (
  SELECT region, round_no, sum(CASE WHEN m >= 6 THEN p ** 6 + (m - 6) * (1 - p) * p ** 6 ELSE 0 END) AS expected
  FROM machines JOIN rates USING (region, round_no) GROUP BY ALL
), found AS (
  SELECT region, round_no, count(*) AS bursts FROM runs GROUP BY ALL
)
SELECT region, round_no, gaps, fast_gaps, coalesce(bursts, 0)::BIGINT AS bursts, expected,
       coalesce(bursts, 0) / nullif(expected, 0) AS ratio
FROM rates JOIN chance USING (region, round_no) LEFT JOIN found USING (region, round_no)
