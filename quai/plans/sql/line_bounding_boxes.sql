-- Extent and mean position of each line code's station points.
WITH h AS (SELECT arg_min(line, file_name) AS h FROM station_text WHERE line_no = 0),
d AS (SELECT string_split(line, ';') AS f FROM station_text, h WHERE line <> h.h),
e AS (SELECT f[15] AS line_id,
             regexp_extract(f[1], '^\s*(-?\d+(?:\.\d+)?)\s*,\s*(-?\d+(?:\.\d+)?)\s*$', ['lat', 'lon']) AS p
      FROM d WHERE len(f) >= 15 AND regexp_full_match(f[1], '\s*(-?\d+(?:\.\d+)?)\s*,\s*(-?\d+(?:\.\d+)?)\s*')),
g AS (SELECT line_id, CAST(p.lat AS DOUBLE) AS lat, CAST(p.lon AS DOUBLE) AS lon FROM e)
SELECT line_id, count(*) AS n, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon,
       avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM g GROUP BY line_id
