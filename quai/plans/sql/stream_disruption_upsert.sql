-- Per disruption id, its newest version in the disruptions topic.
WITH r AS (SELECT "partition", "offset", "timestamp", decode(value) AS s FROM topic_log WHERE topic = 'disruptions' AND value IS NOT NULL),
e AS (SELECT DISTINCT "partition", "offset", "timestamp", unnest(CAST(json_extract(s, '$[*]') AS JSON[])) AS x FROM r WHERE json_type(s) = 'ARRAY'),
el AS (SELECT "partition", "offset", "timestamp", x->>'$.id' AS id,
              timezone('UTC', try_strptime(x->>'$.updated_at', '%Y%m%dT%H%M%S')) AS updated_at,
              x->>'$.status' AS status, x->>'$.cause' AS cause, x->>'$.severity.effect' AS effect, x->>'$.messages[0].text' AS title,
              list_sort(list_distinct([o->>'$.pt_object.id' FOR o IN coalesce(CAST(json_extract(x, '$.impacted_objects[*]') AS JSON[]), [])
                                       IF o->>'$.pt_object.embedded_type' = 'line' AND o->>'$.pt_object.id' IS NOT NULL])) AS line_refs
       FROM e)
SELECT id, updated_at, status, effect, cause, "partition" AS last_partition, "offset" AS last_offset FROM el
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, "timestamp" DESC, "offset" DESC, "partition" DESC) = 1
