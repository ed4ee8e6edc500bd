/*judged_lines*/
SELECT region, member, log_file, line_no, n_fields::INTEGER AS n_fields,
       CASE WHEN n_fields = 6 THEN ts END AS ts, status,
       CASE WHEN status = 'accepted' THEN day_round END::INTEGER AS round_no
FROM judged
