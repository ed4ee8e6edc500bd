WITH gaps AS (
  SELECT id, region, round_no, source, ts, lag(ts) OVER w AS prev_ts,
         date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts)) AS gap_s
  FROM machine_log WHERE is_vote
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
)
SELECT region, round_no, rank::INTEGER AS rank, source, id, prev_ts, ts, gap_s::BIGINT AS gap_s FROM (
  SELECT *, row_number() OVER (PARTITION BY region, round_no ORDER BY gap_s DESC, ts, id) AS rank
  FROM gaps WHERE gap_s IS NOT NULL
) WHERE rank <= 5
