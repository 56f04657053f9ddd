-- Station names equal after NFC, lower case and trimming but stored differently.
WITH st_h AS (SELECT arg_min(line, file_name) AS h FROM station_text WHERE line_no = 0),
sd AS (SELECT string_split(line, ';') AS f FROM station_text, st_h WHERE line <> st_h.h),
n AS (SELECT f[5] AS raw, trim(lower(nfc_normalize(f[5]))) AS name_key FROM sd WHERE len(f) >= 5)
SELECT name_key, list_sort(list(DISTINCT raw)) AS variants, count(*) AS rows FROM n GROUP BY name_key HAVING count(DISTINCT raw) >= 2
