-- Disruptions whose current version is in force at 2026-04-15 08:00 UTC.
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
, p AS (SELECT id, line_refs, effect, unnest(CAST(json_extract(raw, '$.application_periods[*]') AS JSON[])) AS q FROM cur),
t AS (SELECT id, line_refs, effect, timezone('UTC', try_strptime(q->>'$.begin', '%Y%m%dT%H%M%S')) AS b,
             timezone('UTC', try_strptime(q->>'$.end', '%Y%m%dT%H%M%S')) AS e FROM p)
SELECT id, any_value(line_refs) AS line_refs, any_value(effect) AS effect, min(b) AS begin_ts, arg_min(e, (b, e)) AS end_ts
FROM t WHERE b <= TIMESTAMPTZ '2026-04-15 08:00:00+00' AND e >= TIMESTAMPTZ '2026-04-15 08:00:00+00' GROUP BY id
