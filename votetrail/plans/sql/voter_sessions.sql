WITH numbered AS (
  SELECT *, count(*) FILTER (event = 'HABILITA') OVER w AS session, row_number() OVER w AS pos
  FROM machine_log
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id ROWS UNBOUNDED PRECEDING)
), ended AS (
  SELECT *, min(pos) FILTER (is_vote OR event = 'SUSPENDE') OVER (PARTITION BY region, round_no, source, session) AS end_pos
  FROM numbered WHERE session > 0
), sessions AS (
  SELECT region, round_no, source, arg_min(id, pos) AS id, min(ts) AS start_ts,
         max(id) FILTER (pos = end_pos) AS end_id, max(ts) FILTER (pos = end_pos) AS end_ts,
         bool_or(is_vote) FILTER (pos = end_pos) AS voted,
         count(*) FILTER (event = 'CONFIRMA' AND (end_pos IS NULL OR pos < end_pos)) AS choices
  FROM ended GROUP BY region, round_no, source, session
)
SELECT id, region, round_no, source, start_ts, end_id, end_ts,
       CASE WHEN end_id IS NULL THEN 'open' WHEN voted THEN 'vote' ELSE 'suspended' END AS outcome,
       date_diff('second', date_trunc('second', start_ts), date_trunc('second', end_ts)) AS seconds, choices
FROM sessions
