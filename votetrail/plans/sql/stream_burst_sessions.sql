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
SELECT region, round_no, source, arg_min(prev_id, pos) AS start_id, arg_min(prev_ts, pos) AS start_ts,
       max(ts) AS end_ts, (count(*) + 1)::BIGINT AS votes
FROM cands
GROUP BY region, round_no, source, grp
HAVING count(*) + 1 >= 7
