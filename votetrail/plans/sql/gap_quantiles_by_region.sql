WITH gaps AS (
  SELECT id, region, round_no, source, ts, lag(ts) OVER w AS prev_ts,
         date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts)) AS gap_s
  FROM machine_log WHERE is_vote
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
), ranked AS (
  SELECT region, round_no, gap_s, row_number() OVER (PARTITION BY region, round_no ORDER BY gap_s) AS pos,
         count(*) OVER (PARTITION BY region, round_no) AS n
  FROM gaps WHERE gap_s IS NOT NULL
)
SELECT region, round_no, max(n)::BIGINT AS gaps,
       max(gap_s) FILTER (WHERE pos = ceil(n * 1 / 100.0))::BIGINT AS p01,
       max(gap_s) FILTER (WHERE pos = ceil(n * 10 / 100.0))::BIGINT AS p10,
       max(gap_s) FILTER (WHERE pos = ceil(n * 50 / 100.0))::BIGINT AS p50,
       max(gap_s) FILTER (WHERE pos = ceil(n * 90 / 100.0))::BIGINT AS p90,
       max(gap_s) FILTER (WHERE pos = ceil(n * 99 / 100.0))::BIGINT AS p99,
       max(gap_s)::BIGINT AS max_gap
FROM ranked GROUP BY region, round_no
