-- Line-days with at least 3 and at least mean + 3 sd new disruptions.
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
cur AS (SELECT * FROM occ QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, requested_at DESC, fetch_id DESC) = 1)
, s AS (SELECT DISTINCT id, CAST(timezone('UTC', begin_ts) AS DATE) AS day, unnest(line_refs) AS line_ref FROM cur WHERE begin_ts IS NOT NULL),
c AS (SELECT line_ref, day, count(DISTINCT id) AS started FROM s GROUP BY ALL),
grid AS (SELECT line_ref, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c GROUP BY line_ref),
daily AS (SELECT line_ref, day, coalesce(started, 0) AS started FROM grid LEFT JOIN c USING (line_ref, day)),
st AS (SELECT line_ref, count(*) AS n, avg(started) AS mean, stddev_pop(started) AS sd FROM daily GROUP BY line_ref)
SELECT line_ref, day, started, mean, sd FROM daily JOIN st USING (line_ref)
WHERE n >= 7 AND started >= 3 AND started >= mean + 3 * sd
