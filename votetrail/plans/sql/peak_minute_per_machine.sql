WITH v AS (SELECT region, round_no, source, ts, row_number() OVER () AS k FROM machine_log WHERE is_vote),
spans AS (
  SELECT a.region, a.round_no, a.source, a.k, a.ts AS start_ts, count(*) AS c
  FROM v a JOIN v b ON a.region = b.region AND a.round_no = b.round_no AND a.source = b.source
   AND b.ts >= a.ts AND b.ts <= a.ts + INTERVAL 59 SECOND
  GROUP BY a.region, a.round_no, a.source, a.k, a.ts
)
SELECT region, round_no, source, max(c)::BIGINT AS peak_votes, arg_min(start_ts, (-c, start_ts)) AS peak_start,
       (SELECT count(*) FROM v v2 WHERE v2.region = s.region AND v2.round_no = s.round_no AND v2.source = s.source)::BIGINT AS votes
FROM spans s GROUP BY region, round_no, source
