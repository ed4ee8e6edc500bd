WITH gaps AS (
  SELECT region, round_no,
         date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts)) AS gap_s
  FROM machine_log WHERE is_vote
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
), h AS (
  SELECT region, round_no, gap_s, count(*) AS frequency FROM gaps WHERE gap_s IS NOT NULL GROUP BY ALL
)
SELECT region, round_no, gap_s::BIGINT AS gap_s, frequency::BIGINT AS frequency,
       (SELECT sum(h2.frequency) FROM h h2 WHERE h2.region = h.region AND h2.round_no = h.round_no
          AND h2.gap_s <= h.gap_s)::BIGINT AS cumulative,
       ((SELECT sum(h2.frequency) FROM h h2 WHERE h2.region = h.region AND h2.round_no = h.round_no
          AND h2.gap_s <= h.gap_s) / (SELECT sum(h3.frequency) FROM h h3 WHERE h3.region = h.region
          AND h3.round_no = h.round_no))::DOUBLE AS share
FROM h
