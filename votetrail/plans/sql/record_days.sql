/*judged_lines*/
SELECT region, day, count(*)::BIGINT AS records, count(*) FILTER (WHERE is_vote)::BIGINT AS votes,
       count(DISTINCT source)::BIGINT AS sources
FROM judged WHERE n_fields = 6 AND ts IS NOT NULL
GROUP BY region, day
