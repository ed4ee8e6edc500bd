WITH gaps AS (
  SELECT id, region, round_no, source, ts, row_number() OVER w AS pos,
         date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts)) AS gap_s
  FROM machine_log
  WHERE is_vote
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
), s_values AS (SELECT unnest([2, 5, 10, 20, 30, 60]) AS s),
q_values AS (SELECT unnest([1, 2, 3, 5, 8]) AS q),
cands AS (
  SELECT s, g.*, pos - row_number() OVER (PARTITION BY s, region, round_no, source ORDER BY ts, id) AS grp
  FROM gaps g JOIN s_values ON g.gap_s BETWEEN 0 AND s_values.s
), runs AS (
  SELECT s, region, round_no, source, count(*) AS l FROM cands GROUP BY s, region, round_no, source, grp
), frame AS (
  SELECT s, q, region, round_no FROM (SELECT DISTINCT region, round_no FROM machine_log), s_values, q_values
)
SELECT f.s::INTEGER AS s, f.q::INTEGER AS q, f.region, f.round_no,
       count(r.l)::BIGINT AS bursts, coalesce(sum(r.l), 0)::BIGINT AS burst_votes,
       count(DISTINCT r.source)::BIGINT AS machines
FROM frame f LEFT JOIN runs r ON r.s = f.s AND r.region = f.region AND r.round_no = f.round_no AND r.l >= f.q + 1
GROUP BY f.s, f.q, f.region, f.round_no
