-- Station pairs of different line codes and zones within 100 m (brute force).
WITH st_h AS (SELECT arg_min(line, file_name) AS h FROM station_text WHERE line_no = 0),
sd AS (SELECT file_name, line_no, string_split(line, ';') AS f FROM station_text, st_h WHERE line <> st_h.h),
pt AS (SELECT file_name, line_no, f[4] AS station_id, f[8] AS zone_id, f[15] AS line_id,
              regexp_extract(f[1], '^\s*(-?\d+(?:\.\d+)?)\s*,\s*(-?\d+(?:\.\d+)?)\s*$', ['lat', 'lon']) AS p
       FROM sd WHERE len(f) >= 15 AND f[4] <> '' AND regexp_full_match(f[1], '\s*(-?\d+(?:\.\d+)?)\s*,\s*(-?\d+(?:\.\d+)?)\s*')),
pts AS (SELECT file_name, line_no, station_id, zone_id, line_id, CAST(p.lat AS DOUBLE) AS lat, CAST(p.lon AS DOUBLE) AS lon FROM pt),
s AS (SELECT station_id, zone_id, line_id, arg_min(lat, (file_name, line_no)) AS lat, arg_min(lon, (file_name, line_no)) AS lon
      FROM pts WHERE zone_id <> '' GROUP BY ALL),
p AS (SELECT a.station_id AS station_a, a.line_id AS line_a, a.zone_id AS zone_a, b.station_id AS station_b, b.line_id AS line_b, b.zone_id AS zone_b,
             2 * 6371000.0 * asin(sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))) AS distance_m
      FROM s a JOIN s b ON (a.station_id, a.line_id) < (b.station_id, b.line_id) AND a.line_id <> b.line_id AND a.zone_id <> b.zone_id
       AND abs(a.lat - b.lat) < 0.01)
SELECT * FROM p WHERE distance_m <= 100
