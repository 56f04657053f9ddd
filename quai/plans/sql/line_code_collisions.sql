-- Catalog codes held by two or more lines, with station rows under the code.
WITH st_h AS (SELECT arg_min(line, file_name) AS h FROM station_text WHERE line_no = 0),
sd AS (SELECT string_split(line, ';') AS f FROM station_text, st_h WHERE line <> st_h.h),
c AS (SELECT code, list_sort(list(DISTINCT physical_mode)) AS modes, list_sort(list(line_ref)) AS line_refs FROM line_catalog GROUP BY code HAVING count(*) >= 2),
r AS (SELECT f[15] AS code, count(*) AS n FROM sd WHERE len(f) >= 15 GROUP BY 1)
SELECT code, modes, line_refs, coalesce(r.n, 0) AS station_rows FROM c LEFT JOIN r USING (code)
