-- Per archived object: topic, batch time and message counts.
WITH o AS (SELECT *, regexp_full_match(object_key, 'data/([^/]+)/batch_(\d{4}-\d{2}-\d{2}-\d{6})(?:-\d+)?\.json') AS ok,
                  json_valid(body) AND json_type(body) = 'ARRAY' AS arr FROM archive_objects),
e AS (SELECT object_key, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS x FROM o WHERE arr),
c AS (SELECT object_key, count(*) FILTER (WHERE json_type(x) = 'NULL') AS nn,
             sum(CASE WHEN json_type(x) = 'ARRAY' THEN json_array_length(x) ELSE 0 END) AS items FROM e GROUP BY object_key)
SELECT o.object_key, CASE WHEN ok THEN regexp_extract(o.object_key, '^data/([^/]+)/', 1) END AS topic,
       CASE WHEN ok THEN timezone('UTC', strptime(regexp_extract(o.object_key, 'batch_(\d{4}-\d{2}-\d{2}-\d{6})(?:-\d+)?\.json$', 1), '%Y-%m-%d-%H%M%S')) END AS batch_ts,
       CASE WHEN arr THEN CAST(json_array_length(body) AS INTEGER) END AS messages,
       CASE WHEN arr THEN CAST(coalesce(c.nn, 0) AS INTEGER) END AS null_messages,
       CASE WHEN arr THEN CAST(coalesce(c.items, 0) AS BIGINT) END AS items, size
FROM o LEFT JOIN c USING (object_key)
