SELECT region, round_no, source, count(*)::BIGINT AS records, count(*) FILTER (WHERE is_vote)::BIGINT AS votes,
       min(ts) AS first_ts, max(ts) AS last_ts,
       arg_min(id, (ts, id)) FILTER (WHERE is_vote) AS first_vote_id,
       min(ts) FILTER (WHERE is_vote) AS first_vote_ts, max(ts) FILTER (WHERE is_vote) AS last_vote_ts
FROM machine_log GROUP BY region, round_no, source
