/*judged_lines*/
, merged AS (
  SELECT region, source FROM log_lines GROUP BY region, source HAVING count(DISTINCT member) > 1
), accepted AS (
  SELECT j.region, j.day_round AS round_no, j.source, j.member, j.log_file, j.line_no, j.ts, j.is_vote,
         row_number() OVER (ORDER BY j.region::BLOB, j.day_round, j.member::BLOB, j.log_file::BLOB, j.line_no) AS id
  FROM judged j JOIN merged m ON m.region = j.region AND m.source = j.source
  WHERE j.status = 'accepted'
), votes AS (
  SELECT * FROM accepted WHERE is_vote
)
SELECT region, round_no::INTEGER AS round_no, source, member, log_file, line_no, id::BIGINT AS id, ts,
       date_diff('second', date_trunc('second', lag(ts) OVER (PARTITION BY region, round_no, member ORDER BY ts, id)),
                 date_trunc('second', ts))::BIGINT AS gap_s,
       date_diff('second', date_trunc('second', lag(ts) OVER (PARTITION BY region, round_no, source ORDER BY ts, id)),
                 date_trunc('second', ts))::BIGINT AS merged_gap_s
FROM votes
