WITH gaps AS (
  SELECT id, region, round_no, source, ts, lag(ts) OVER w AS prev_ts,
         date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts)) AS gap_s
  FROM machine_log WHERE is_vote
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
), h AS (
  SELECT region, round_no, gap_s, count(*) AS f FROM gaps WHERE gap_s IS NOT NULL GROUP BY ALL
)
SELECT region, round_no, arg_max(gap_s, (f, -gap_s))::BIGINT AS mode_gap, max(f)::BIGINT AS mode_frequency,
       coalesce(sum(f) FILTER (WHERE gap_s BETWEEN 0 AND 10), 0)::BIGINT AS fast_votes,
       coalesce(sum(f) FILTER (WHERE gap_s = 0), 0)::BIGINT AS zero_votes
FROM h GROUP BY region, round_no
