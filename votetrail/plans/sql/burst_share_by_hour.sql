WITH gaps AS (
  SELECT id, region, round_no, source, ts, row_number() OVER w AS pos,
         date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts)) AS gap_s
  FROM machine_log
  WHERE is_vote
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
), cands AS (
  SELECT *, pos - row_number() OVER (PARTITION BY region, round_no, source ORDER BY ts, id) AS grp
  FROM gaps WHERE gap_s BETWEEN 0 AND 10
), burst_votes AS (
  SELECT * FROM cands QUALIFY count(*) OVER (PARTITION BY region, round_no, source, grp) >= 6
), hourly AS (
  SELECT region, round_no, hour(ts) AS hour, count(*) AS votes FROM gaps GROUP BY ALL
), bh AS (
  SELECT region, round_no, hour(ts) AS hour, count(*) AS burst_votes FROM burst_votes GROUP BY ALL
)
SELECT h.region, h.round_no, h.hour::INTEGER AS hour, h.votes::BIGINT AS votes,
       coalesce(b.burst_votes, 0)::BIGINT AS burst_votes,
       (coalesce(b.burst_votes, 0) / h.votes)::DOUBLE AS share
FROM hourly h LEFT JOIN bh b USING (region, round_no, hour)
