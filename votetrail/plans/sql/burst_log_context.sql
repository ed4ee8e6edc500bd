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
)
SELECT r.first_id, m.id, m.region, m.round_no, m.source, m.ts, m.level, m.event, m.message,
       date_diff('second', date_trunc('second', r.anchor_ts), date_trunc('second', m.ts)) AS offset_s
FROM runs r JOIN machine_log m USING (region, round_no, source)
WHERE m.ts BETWEEN r.anchor_ts - INTERVAL 60 SECOND AND r.last_ts + INTERVAL 60 SECOND
