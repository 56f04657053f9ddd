-- Per line code: zones served and neighbouring codes.
WITH st_h AS (SELECT arg_min(line, file_name) AS h FROM station_text WHERE line_no = 0),
sd AS (SELECT string_split(line, ';') AS f FROM station_text, st_h WHERE line <> st_h.h),
sv AS (SELECT DISTINCT f[15] AS line_id, f[8] AS zone_id FROM sd WHERE len(f) >= 15 AND f[8] <> ''),
ed AS (SELECT a.line_id AS line_a, b.line_id AS line_b, count(*) AS shared_zones FROM sv a JOIN sv b USING (zone_id)
       WHERE a.line_id < b.line_id GROUP BY ALL),
e2 AS (SELECT line_a AS src, line_b AS dst FROM ed UNION ALL SELECT line_b, line_a FROM ed),
nodes AS (SELECT DISTINCT line_id AS node FROM sv),
z AS (SELECT line_id, count(*) AS zones FROM sv GROUP BY line_id),
d AS (SELECT src AS line_id, count(*) AS degree FROM e2 GROUP BY src)
SELECT line_id, zones, coalesce(degree, 0) AS degree FROM z LEFT JOIN d USING (line_id)
