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
  SELECT region, round_no, source, count(*) AS l FROM cands GROUP BY region, round_no, source, grp HAVING count(*) >= 6
), per_machine AS (
  SELECT region, round_no, source, count(*) AS bursts, sum(l) AS burst_votes FROM runs GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY bursts DESC, burst_votes DESC, region::BLOB, round_no, source::BLOB))::INTEGER AS rank,
       region, round_no, source, bursts::BIGINT AS bursts, burst_votes::BIGINT AS burst_votes
FROM per_machine
QUALIFY rank <= 20
