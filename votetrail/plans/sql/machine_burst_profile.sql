-- Votes, fast votes and reported bursts (S = 10, Q = 5) of every machine.
WITH gaps AS (
  SELECT region, round_no, source, ts, id,
         date_diff('second', lag(ts) OVER machine, ts) BETWEEN 0 AND 10 AS fast
  FROM machine_log WHERE is_vote
  WINDOW machine AS (PARTITION BY region, round_no, source ORDER BY ts, id)
), runs AS (
  SELECT region, round_no, source, coalesce(fast, false) AS fast,
         sum(CASE WHEN fast THEN 0 ELSE 1 END) OVER (PARTITION BY region, round_no, source ORDER BY ts, id) AS run
  FROM gaps
), lengths AS (
  SELECT region, round_no, source, count(*) AS votes, count(*) FILTER (WHERE fast) AS n
  FROM runs GROUP BY region, round_no, source, run
)
SELECT region, round_no, source, sum(votes)::BIGINT AS votes, sum(n)::BIGINT AS fast_votes,
       count(*) FILTER (WHERE n >= 6) AS bursts,
       coalesce(sum(n) FILTER (WHERE n >= 6), 0)::BIGINT AS burst_votes, max(n) AS longest_run
FROM lengths GROUP BY region, round_no, source
