-- Line ids used by the station export or the feed and unknown to the catalog.
WITH pg AS (SELECT * FROM feed_pages WHERE status = 200
            QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY landed_at DESC) = 1),
el AS (SELECT fetch_id, requested_at, landed_at, generate_subscripts(a, 1) - 1 AS position, unnest(a) AS x
       FROM (SELECT *, CAST(json_extract(body, '$.disruptions[*]') AS JSON[]) AS a FROM pg)),
occ AS (SELECT fetch_id, requested_at, landed_at, position, x->>'$.id' AS id,
               timezone('UTC', try_strptime(x->>'$.updated_at', '%Y%m%dT%H%M%S')) AS updated_at,
               x->>'$.status' AS status, x->>'$.cause' AS cause, x->>'$.severity.effect' AS effect,
               coalesce(json_type(x, '$.severity') = 'NULL', true) AS severity_null,
               timezone('UTC', try_strptime(x->>'$.application_periods[0].begin', '%Y%m%dT%H%M%S')) AS begin_ts,
               timezone('UTC', try_strptime(x->>'$.application_periods[0].end', '%Y%m%dT%H%M%S')) AS end_ts,
               x->>'$.messages[0].text' AS title,
               list_sort(list_distinct([o->>'$.pt_object.id' FOR o IN coalesce(CAST(json_extract(x, '$.impacted_objects[*]') AS JSON[]), [])
                                        IF o->>'$.pt_object.embedded_type' = 'line' AND o->>'$.pt_object.id' IS NOT NULL])) AS line_refs,
               x AS raw
        FROM el),
cur AS (SELECT * FROM occ QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, requested_at DESC, fetch_id DESC) = 1),
st_h AS (SELECT arg_min(line, file_name) AS h FROM station_text WHERE line_no = 0),
sd AS (SELECT string_split(line, ';') AS f FROM station_text, st_h WHERE line <> st_h.h),
su AS (SELECT 'stations' AS source, 'line:RVL:' || f[13] AS line_ref FROM sd WHERE len(f) >= 13),
fr AS (SELECT 'feed' AS source, r->>'$.line.id' AS line_ref FROM pg, unnest(coalesce(CAST(json_extract(body, '$.line_reports[*]') AS JSON[]), [])) AS u(r)),
fi AS (SELECT 'feed' AS source, o->>'$.pt_object.id' AS line_ref FROM occ, unnest(coalesce(CAST(json_extract(raw, '$.impacted_objects[*]') AS JSON[]), [])) AS u(o)
       WHERE o->>'$.pt_object.embedded_type' = 'line'),
a AS (SELECT * FROM su UNION ALL SELECT * FROM fr UNION ALL SELECT * FROM fi)
SELECT source, line_ref, count(*) AS uses FROM a WHERE line_ref IS NOT NULL AND line_ref NOT IN (SELECT line_ref FROM line_catalog) GROUP BY ALL
