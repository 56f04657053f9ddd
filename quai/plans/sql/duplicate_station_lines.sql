-- Data lines occurring on two or more rows, with their first place.
WITH h AS (SELECT arg_min(line, file_name) AS h FROM station_text WHERE line_no = 0),
d AS (SELECT file_name, line_no, line FROM station_text, h WHERE line <> h.h),
r AS (SELECT *, row_number() OVER (PARTITION BY line ORDER BY file_name, line_no) AS rn,
             count(*) OVER (PARTITION BY line) AS c FROM d)
SELECT sha256(line) AS line_sha256, c AS copies, file_name AS first_file, line_no AS first_line_no,
       CASE WHEN len(string_split(line, ';')) >= 15 THEN string_split(line, ';')[15] END AS line_id
FROM r WHERE rn = 1 AND c >= 2
