-- Station lines per line code (header removed by value, naive split).
WITH h AS (SELECT arg_min(line, file_name) AS h FROM station_text WHERE line_no = 0),
d AS (SELECT string_split(line, ';') AS f FROM station_text, h WHERE line <> h.h)
SELECT f[15] AS line_id, count(*) AS n_stations FROM d GROUP BY f[15]
