-- Per UTC archiving day: disruption elements, distinct ids and versions.
WITH o AS (SELECT object_key, body, CAST(strptime(regexp_extract(object_key, 'batch_(\d{4}-\d{2}-\d{2}-\d{6})(?:-\d+)?\.json$', 1), '%Y-%m-%d-%H%M%S') AS DATE) AS day
           FROM archive_objects WHERE starts_with(object_key, 'data/disruptions/')),
m AS (SELECT day, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS x FROM o WHERE json_type(body) = 'ARRAY'),
d AS (SELECT day, unnest(CAST(json_extract(x, '$[*]') AS JSON[])) AS y FROM m WHERE json_type(x) = 'ARRAY'),
e AS (SELECT day, y->>'$.id' AS id, y->>'$.updated_at' AS u FROM d WHERE json_type(y) = 'OBJECT'),
oc AS (SELECT day, count(*) AS objects FROM o GROUP BY day)
SELECT day, objects, count(*) AS elements, count(DISTINCT id) AS disruptions, count(DISTINCT (id, u)) FILTER (WHERE id IS NOT NULL AND u IS NOT NULL) AS versions
FROM e JOIN oc USING (day) GROUP BY day, objects
