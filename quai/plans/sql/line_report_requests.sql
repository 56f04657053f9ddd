-- One per-line request per line referenced by field 12 of the station export.
WITH h AS (SELECT arg_min(line, file_name) AS h FROM station_text WHERE line_no = 0),
d AS (SELECT string_split(line, ';') AS f FROM station_text, h WHERE line <> h.h)
SELECT 'line:RVL:' || f[13] AS line_ref,
       'https://feed.transit-lys.invalid/v2/line_reports/line:RVL:' || f[13] || '/line_reports' AS url,
       count(*) AS n_lines
FROM d WHERE len(f) >= 13 AND f[13] <> '' GROUP BY f[13]
