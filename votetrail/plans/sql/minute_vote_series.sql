WITH m AS (
  SELECT region, round_no, date_trunc('minute', ts) AS minute, count(*) AS votes
  FROM machine_log WHERE is_vote GROUP BY ALL
)
SELECT region, round_no, minute, votes::BIGINT AS votes,
       sum(votes) OVER (PARTITION BY region, round_no ORDER BY minute)::BIGINT AS cumulative
FROM m
