WITH numbered AS (
  SELECT *, sum(CASE WHEN is_vote THEN 1 ELSE 0 END) OVER w AS vote_no
  FROM machine_log
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id ROWS UNBOUNDED PRECEDING)
), votes AS (
  SELECT id, region, round_no, source, ts, vote_no,
         lag(ts) OVER (PARTITION BY region, round_no, source ORDER BY ts, id) AS prev_ts
  FROM numbered WHERE is_vote
), others AS (
  SELECT region, round_no, source, vote_no, count(*) AS between_n,
         count(*) FILTER (WHERE event = 'HABILITA') AS enables
  FROM numbered WHERE NOT is_vote GROUP BY ALL
)
SELECT v.id, v.region, v.round_no, v.source, v.ts,
       date_diff('second', date_trunc('second', v.prev_ts), date_trunc('second', v.ts))::BIGINT AS gap_s,
       coalesce(o.between_n, 0)::BIGINT AS "between", coalesce(o.enables, 0)::BIGINT AS enables
FROM votes v LEFT JOIN others o
  ON o.region = v.region AND o.round_no = v.round_no AND o.source = v.source AND o.vote_no = v.vote_no - 1
WHERE v.prev_ts IS NOT NULL
