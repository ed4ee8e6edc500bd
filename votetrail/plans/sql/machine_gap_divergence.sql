WITH gaps AS (
  SELECT region, round_no, source,
         date_diff('second', date_trunc('second', lag(ts) OVER w), date_trunc('second', ts)) AS gap_s
  FROM machine_log WHERE is_vote
  WINDOW w AS (PARTITION BY region, round_no, source ORDER BY ts, id)
), binned AS (
  SELECT region, round_no, source,
         CASE WHEN gap_s <= 10 THEN 0 WHEN gap_s <= 30 THEN 1 WHEN gap_s <= 60 THEN 2
              WHEN gap_s <= 120 THEN 3 WHEN gap_s <= 600 THEN 4 ELSE 5 END AS bin
  FROM gaps WHERE gap_s IS NOT NULL
), q AS (
  SELECT region, round_no, bin, count(*) / sum(count(*)) OVER (PARTITION BY region, round_no) AS q
  FROM binned GROUP BY region, round_no, bin
), p AS (
  SELECT region, round_no, source, bin, count(*) / sum(count(*)) OVER (PARTITION BY region, round_no, source) AS p,
         sum(count(*)) OVER (PARTITION BY region, round_no, source) AS gaps
  FROM binned GROUP BY region, round_no, source, bin
), scored AS (
  SELECT p.region, p.round_no, p.source, max(p.gaps)::BIGINT AS gaps, sum(p.p * ln(p.p / q.q))::DOUBLE AS divergence
  FROM p JOIN q USING (region, round_no, bin)
  GROUP BY p.region, p.round_no, p.source HAVING max(p.gaps) >= 20
)
SELECT region, round_no, source, gaps, divergence,
       row_number() OVER (PARTITION BY region, round_no ORDER BY divergence DESC, source::BLOB)::INTEGER AS rank
FROM scored
