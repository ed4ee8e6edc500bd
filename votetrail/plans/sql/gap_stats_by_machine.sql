WITH gaps AS (
  SELECT id, region, round_no, source, ts, lag(ts) OVER w AS prev_ts,
         date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts)) AS gap_s
  FROM machine_log WHERE is_vote
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
)
SELECT region, round_no, source, count(*)::BIGINT AS gaps, min(gap_s)::BIGINT AS min_gap, max(gap_s)::BIGINT AS max_gap,
       sum(gap_s)::BIGINT AS total_gap, (sum(gap_s) / count(*))::DOUBLE AS mean_gap,
       quantile_disc(gap_s, 0.5)::BIGINT AS median_gap
FROM gaps WHERE gap_s IS NOT NULL GROUP BY region, round_no, source
