-- Line codes equal up to case, surrounding spaces and leading zeros.
WITH h AS (SELECT arg_min(line, file_name) AS h FROM station_text WHERE line_no = 0),
d AS (SELECT string_split(line, ';') AS f FROM station_text, h WHERE line <> h.h),
e AS (SELECT f[15] AS raw, upper(trim(f[15], ' ')) AS t FROM d WHERE len(f) >= 15),
n AS (SELECT raw, CASE WHEN regexp_full_match(t, '[0-9]+') THEN coalesce(nullif(ltrim(t, '0'), ''), '0') ELSE t END AS norm_code FROM e),
r AS (SELECT norm_code, raw, count(*) AS c FROM n GROUP BY ALL)
SELECT norm_code, list_sort(list(raw)) AS variants, sum(c)::BIGINT AS rows, arg_min(raw, (-c, raw)) AS main_variant
FROM r GROUP BY norm_code HAVING count(*) >= 2
