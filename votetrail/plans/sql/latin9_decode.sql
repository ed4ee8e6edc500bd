SELECT region, member, log_file, line_no,
       array_to_string(list_transform(
         range(octet_length(line)),
         lambda i: chr(CASE ('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER
                   WHEN 164 THEN 8364 WHEN 166 THEN 352 WHEN 168 THEN 353 WHEN 180 THEN 381
                   WHEN 184 THEN 382 WHEN 188 THEN 338 WHEN 189 THEN 339 WHEN 190 THEN 376
                   ELSE ('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER END)), '') AS text
FROM log_lines
