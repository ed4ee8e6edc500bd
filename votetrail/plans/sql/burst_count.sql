WITH gaps AS (
  SELECT id, region, round_no, source, ts, row_number() OVER w AS pos,
         date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts)) AS gap_s
  FROM machine_log
  WHERE is_vote
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
), cands AS (
  SELECT *, pos - row_number() OVER (PARTITION BY region, round_no, source ORDER BY ts, id) AS grp
  FROM gaps WHERE gap_s BETWEEN 0 AND 10
), runs AS (
  SELECT region, round_no, count(*) AS l FROM cands GROUP BY region, round_no, source, grp HAVING count(*) >= 6
), rr AS (SELECT DISTINCT region, round_no FROM machine_log)
SELECT rr.region, rr.round_no, count(runs.l)::BIGINT AS bursts, coalesce(sum(runs.l), 0)::BIGINT AS burst_votes
FROM rr LEFT JOIN runs USING (region, round_no)
GROUP BY rr.region, rr.round_no
