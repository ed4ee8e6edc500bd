WITH frame AS (SELECT uf AS region, r AS round_no FROM uf_codes, (SELECT unnest([1, 2]) AS r)),
per AS (
  SELECT region, round_no, count(DISTINCT source) AS machines,
         count(DISTINCT source) FILTER (WHERE is_vote) AS voting_machines,
         count(*) AS records, count(*) FILTER (WHERE is_vote) AS votes
  FROM machine_log GROUP BY ALL
), full_rows AS (
  SELECT f.region, f.round_no::INTEGER AS round_no, coalesce(machines, 0)::BIGINT AS machines,
         coalesce(voting_machines, 0)::BIGINT AS voting_machines, coalesce(records, 0)::BIGINT AS records,
         coalesce(votes, 0)::BIGINT AS votes
  FROM frame f LEFT JOIN per p ON p.region = f.region AND p.round_no = f.round_no
)
SELECT *, CASE WHEN sum(votes) OVER (PARTITION BY round_no) > 0
               THEN votes / sum(votes) OVER (PARTITION BY round_no) ELSE 0 END::DOUBLE AS share
FROM full_rows
