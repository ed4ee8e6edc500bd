SELECT event, message, count(*)::BIGINT AS records, count(DISTINCT region)::BIGINT AS regions,
       coalesce(event = 'VOTA' AND message = 'O voto do eleitor foi computado', false) AS is_vote_marker
FROM machine_log GROUP BY event, message
