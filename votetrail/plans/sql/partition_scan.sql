SELECT id, region, round_no, ts, level, contest, event, message, hash, is_vote, source
FROM machine_log WHERE region = 'SP' AND round_no = 2
