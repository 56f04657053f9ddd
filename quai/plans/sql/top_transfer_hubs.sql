-- The twenty zones served by the most line codes, ties kept.
WITH h AS (SELECT arg_min(line, file_name) AS h FROM station_text WHERE line_no = 0),
d AS (SELECT string_split(line, ';') AS f FROM station_text, h WHERE line <> h.h),
e AS (SELECT f[8] AS zone_id, f[9] AS zone_name, f[15] AS line_id FROM d WHERE len(f) >= 15 AND f[8] <> ''),
z AS (SELECT zone_id, coalesce(min(zone_name), '') AS zone_name, count(DISTINCT line_id) AS n_lines FROM e GROUP BY zone_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY n_lines DESC) AS INTEGER) AS rnk FROM z)
SELECT zone_id, zone_name, n_lines, rnk FROM r WHERE rnk <= 20
