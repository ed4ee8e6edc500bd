SELECT region, round_no, problem, count(*)::BIGINT AS rows FROM (
  SELECT m.region, m.round_no,
         CASE WHEN m.region NOT IN (SELECT uf FROM uf_codes) THEN 'region'
              WHEN m.round_no IS NULL OR m.round_no NOT IN (SELECT round_no FROM election_rounds) THEN 'round'
              WHEN CAST(m.ts AS DATE) IS DISTINCT FROM (SELECT election_day FROM election_rounds e WHERE e.round_no = m.round_no)
                THEN 'day' END AS problem
  FROM machine_log m
) WHERE problem IS NOT NULL GROUP BY ALL
