-- Line codes serving each zone.
WITH h AS (SELECT arg_min(line, file_name) AS h FROM station_text WHERE line_no = 0),
d AS (SELECT string_split(line, ';') AS f FROM station_text, h WHERE line <> h.h),
e AS (SELECT f[8] AS zone_id, f[15] AS line_id FROM d WHERE len(f) >= 15 AND f[8] <> '')
SELECT zone_id, list_sort(list(DISTINCT line_id)) AS line_ids, count(DISTINCT line_id) AS n_lines, count(*) AS rows
FROM e GROUP BY zone_id
