SELECT region, round_no, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE hash IS NULL)::BIGINT AS null_hash,
       count(*) FILTER (WHERE hash = '')::BIGINT AS empty_hash,
       count(*) FILTER (WHERE hash <> '' AND NOT regexp_full_match(hash, '[0-9A-F]{16}'))::BIGINT AS bad_hash,
       count(*) FILTER (WHERE regexp_full_match(hash, '[0-9A-F]{16}'))::BIGINT AS good_hash
FROM machine_log GROUP BY ALL
