/*judged_lines*/
SELECT region, day_round::INTEGER AS round_no, source, member, log_file, line_no, event, message,
       CASE WHEN message = 'O voto do eleitor foi computado' THEN 'event'
            WHEN event = 'VOTA' THEN 'message' ELSE 'both' END AS kind
FROM judged
WHERE status = 'accepted' AND NOT is_vote AND lower(event) = 'vota'
  AND regexp_replace(lower(message), '[.\s]+$', '') = 'o voto do eleitor foi computado'
