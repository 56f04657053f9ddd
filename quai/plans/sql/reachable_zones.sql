-- Zones within two changes of line from the zone with the most line codes.
WITH RECURSIVE st_h AS (SELECT arg_min(line, file_name) AS h FROM station_text WHERE line_no = 0),
sd AS (SELECT string_split(line, ';') AS f FROM station_text, st_h WHERE line <> st_h.h),
sv AS (SELECT DISTINCT f[15] AS line_id, f[8] AS zone_id FROM sd WHERE len(f) >= 15 AND f[8] <> ''),
ed AS (SELECT a.line_id AS line_a, b.line_id AS line_b, count(*) AS shared_zones FROM sv a JOIN sv b USING (zone_id)
       WHERE a.line_id < b.line_id GROUP BY ALL),
e2 AS (SELECT line_a AS src, line_b AS dst FROM ed UNION ALL SELECT line_b, line_a FROM ed),
nodes AS (SELECT DISTINCT line_id AS node FROM sv),
zc AS (SELECT zone_id, count(*) AS n FROM sv GROUP BY zone_id),
z0 AS (SELECT zone_id FROM zc ORDER BY n DESC, zone_id LIMIT 1),
r(node, d) AS (SELECT line_id, 0 FROM sv WHERE zone_id = (SELECT zone_id FROM z0)
               UNION SELECT e2.dst, r.d + 1 FROM r JOIN e2 ON r.node = e2.src WHERE r.d < 2),
ld AS (SELECT node AS line_id, min(d) AS d FROM r GROUP BY node),
zd AS (SELECT zone_id, line_id, d FROM sv JOIN ld USING (line_id)),
zm AS (SELECT zone_id, min(d) AS changes FROM zd GROUP BY zone_id)
SELECT zone_id, CAST(changes AS INTEGER) AS changes, count(DISTINCT line_id) AS via_lines
FROM zd JOIN zm USING (zone_id) WHERE d = changes GROUP BY zone_id, changes
