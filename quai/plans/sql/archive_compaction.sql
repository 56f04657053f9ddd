-- One document per topic and UTC day of batch time, messages ordered by batch time, key and position.
WITH o AS (SELECT object_key, body, regexp_extract(object_key, '^data/([^/]+)/', 1) AS topic,
                  strptime(regexp_extract(object_key, 'batch_(\d{4}-\d{2}-\d{2}-\d{6})(?:-\d+)?\.json$', 1), '%Y-%m-%d-%H%M%S') AS ts
           FROM archive_objects
           WHERE regexp_full_match(object_key, 'data/([^/]+)/batch_(\d{4}-\d{2}-\d{2}-\d{6})(?:-\d+)?\.json') AND json_type(body) = 'ARRAY'),
e AS (SELECT topic, CAST(ts AS DATE) AS day, ts, object_key, generate_subscripts(xs, 1) AS i, unnest(xs) AS x
      FROM (SELECT *, CAST(json_extract(body, '$[*]') AS JSON[]) AS xs FROM o)),
d AS (SELECT topic, day, count(*) AS n_messages, '[' || string_agg(CAST(x AS VARCHAR), ',' ORDER BY ts, object_key, i) || ']' AS document
      FROM e GROUP BY ALL),
n AS (SELECT topic, CAST(ts AS DATE) AS day, count(*) AS n_objects FROM o GROUP BY ALL)
SELECT n.topic, n.day, n_objects, coalesce(n_messages, 0) AS n_messages, coalesce(document, '[]') AS document
FROM n LEFT JOIN d USING (topic, day)
