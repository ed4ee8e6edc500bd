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
), v AS (SELECT region, round_no, count(*) AS votes FROM gaps GROUP BY ALL),
r AS (SELECT region, round_no, count(*) AS bursts, sum(l) AS burst_votes FROM runs GROUP BY ALL)
SELECT v.region, v.round_no, v.votes::BIGINT AS votes, coalesce(bursts, 0)::BIGINT AS bursts,
       coalesce(burst_votes, 0)::BIGINT AS burst_votes,
       (coalesce(bursts, 0) * 1000.0 / v.votes)::DOUBLE AS bursts_per_1000,
       (coalesce(burst_votes, 0) * 1000.0 / v.votes)::DOUBLE AS burst_votes_per_1000
FROM v LEFT JOIN r USING (region, round_no)
