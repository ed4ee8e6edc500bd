WITH decoded AS (
  SELECT region, member, source, log_file, line_no, line,
         array_to_string(list_transform(
           range(octet_length(line)),
           lambda i: chr(CASE ('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER
                     WHEN 164 THEN 8364 WHEN 166 THEN 352 WHEN 168 THEN 353 WHEN 180 THEN 381
                     WHEN 184 THEN 382 WHEN 188 THEN 338 WHEN 189 THEN 339 WHEN 190 THEN 376
                     ELSE ('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER END)), '') AS text
  FROM log_lines
), fielded AS (
  SELECT *,
         CASE WHEN position('"' IN text) = 0 THEN string_split(text, chr(9))
              ELSE list_transform(
                     regexp_extract_all(chr(9) || text, '\t("(?:[^"]|"")*"|[^\t]*)', 1),
                     lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"')
                                    THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END)
         END AS f
  FROM decoded
), parsed AS (
  SELECT *, len(f) AS n_fields,
         CASE WHEN len(f) = 6 AND regexp_full_match(f[1], '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}')
              THEN try_strptime(f[1], '%d/%m/%Y %H:%M:%S') END AS ts,
         CASE WHEN len(f) = 6 THEN trim(f[2], ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) END AS level,
         CASE WHEN len(f) = 6 THEN trim(f[3], ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) END AS contest,
         CASE WHEN len(f) = 6 THEN trim(f[4], ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) END AS event,
         CASE WHEN len(f) = 6 THEN trim(f[5], ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) END AS message,
         CASE WHEN len(f) = 6 THEN trim(f[6], ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) END AS hash
  FROM fielded
), judged AS (
  SELECT p.*, CAST(p.ts AS DATE) AS day, e.round_no AS day_round,
         CASE WHEN p.n_fields <> 6 THEN 'arity'
              WHEN p.ts IS NULL THEN 'timestamp'
              WHEN e.round_no IS NULL THEN 'other_day'
              WHEN length(p.level) > 10 OR length(p.contest) > 8 OR length(p.event) > 15
                   OR length(p.message) > 255 OR length(p.hash) > 16 THEN 'width'
              ELSE 'accepted' END AS status,
         coalesce(p.event = 'VOTA' AND p.message = 'O voto do eleitor foi computado', false) AS is_vote
  FROM parsed p LEFT JOIN election_rounds e ON e.election_day = CAST(p.ts AS DATE)
)
