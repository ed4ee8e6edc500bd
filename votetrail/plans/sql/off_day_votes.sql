/*judged_lines*/
SELECT region, source, member, log_file, line_no, ts
FROM judged WHERE status = 'other_day' AND is_vote
