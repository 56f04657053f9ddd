-- Distinct stations, zones and modes per line code.
WITH h AS (SELECT arg_min(line, file_name) AS h FROM station_text WHERE line_no = 0),
d AS (SELECT string_split(line, ';') AS f FROM station_text, h WHERE line <> h.h),
e AS (SELECT * FROM d WHERE len(f) >= 16)
SELECT f[15] AS line_id, count(*) AS rows,
       count(DISTINCT CASE WHEN f[4] <> '' THEN f[4] END) AS stations,
       count(DISTINCT CASE WHEN f[8] <> '' THEN f[8] END) AS zones,
       list_sort(list(DISTINCT f[16])) AS modes
FROM e GROUP BY f[15]
