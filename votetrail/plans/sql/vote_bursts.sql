WITH gaps AS (
  SELECT id, region, round_no, source, ts, lag(id) OVER w AS prev_id,
         row_number() OVER w AS pos,
         date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts)) AS gap_s
  FROM machine_log
  WHERE is_vote
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
), cands AS (
  SELECT *, pos - row_number() OVER (PARTITION BY region, round_no, source ORDER BY ts, id) AS grp
  FROM gaps WHERE gap_s BETWEEN 0 AND 10
), runs AS (
  SELECT region, round_no, source, grp, min(pos) AS first_pos, arg_min(prev_id, pos) AS anchor_id
  FROM cands GROUP BY region, round_no, source, grp HAVING count(*) >= 6
)
SELECT c.region, c.round_no, c.id, c.source, c.ts,
       (CASE WHEN c.pos = r.first_pos THEN -1 ELSE c.gap_s END)::BIGINT AS gap_s,
       r.anchor_id::BIGINT AS run_no
FROM cands c JOIN runs r USING (region, round_no, source, grp)
