-- Fewest links between every ordered pair of connected line codes.
WITH RECURSIVE st_h AS (SELECT arg_min(line, file_name) AS h FROM station_text WHERE line_no = 0),
sd AS (SELECT string_split(line, ';') AS f FROM station_text, st_h WHERE line <> st_h.h),
sv AS (SELECT DISTINCT f[15] AS line_id, f[8] AS zone_id FROM sd WHERE len(f) >= 15 AND f[8] <> ''),
ed AS (SELECT a.line_id AS line_a, b.line_id AS line_b, count(*) AS shared_zones FROM sv a JOIN sv b USING (zone_id)
       WHERE a.line_id < b.line_id GROUP BY ALL),
e2 AS (SELECT line_a AS src, line_b AS dst FROM ed UNION ALL SELECT line_b, line_a FROM ed),
nodes AS (SELECT DISTINCT line_id AS node FROM sv),
r(a, b, d) AS (SELECT node, node, 0 FROM nodes
               UNION SELECT r.a, e2.dst, r.d + 1 FROM r JOIN e2 ON r.b = e2.src WHERE r.d < (SELECT count(*) FROM nodes))
SELECT a AS from_line, b AS to_line, CAST(min(d) AS INTEGER) AS transfers FROM r WHERE a <> b GROUP BY a, b
