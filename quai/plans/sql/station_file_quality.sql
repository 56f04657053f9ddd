-- Per export file: header check and line defects.
WITH h AS (SELECT arg_min(line, file_name) AS h FROM station_text WHERE line_no = 0),
d AS (SELECT file_name, line_no, line = h.h AS is_header, string_split(line, ';') AS f FROM station_text, h)
SELECT file_name, count(*) AS lines,
       coalesce(bool_or(line_no = 0 AND is_header), false) AS header_ok,
       count(*) FILTER (WHERE line_no > 0 AND is_header) AS header_copies,
       count(*) FILTER (WHERE NOT is_header) AS data_lines,
       count(*) FILTER (WHERE NOT is_header AND len(f) < 15) AS short,
       count(*) FILTER (WHERE NOT is_header AND len(f) <> 28) AS bad_width,
       count(*) FILTER (WHERE NOT is_header AND len(f) >= 15 AND f[15] = '') AS empty_line_id,
       count(*) FILTER (WHERE NOT is_header AND len(f) >= 8 AND f[8] = '') AS empty_zone
FROM d GROUP BY file_name
