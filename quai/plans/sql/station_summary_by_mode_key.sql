-- Station analytics keyed by line code and mode.
WITH h AS (SELECT arg_min(line, file_name) AS h FROM station_text WHERE line_no = 0),
d AS (SELECT string_split(line, ';') AS f FROM station_text, h WHERE line <> h.h)
SELECT f[15] AS line_id, f[16] AS mode, count(*) AS n_stations, list_sort(list(f[8])) AS zone_ids
FROM d GROUP BY f[15], f[16]
