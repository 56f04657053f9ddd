-- Archived objects read back as one row per message.
WITH a AS (SELECT object_key, CAST(json_extract(body, '$[*]') AS JSON[]) AS xs FROM archive_objects WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (SELECT object_key, generate_subscripts(xs, 1) - 1 AS i, unnest(xs) AS x FROM a)
SELECT object_key, regexp_extract(object_key, '^data/([^/]+)/', 1) AS topic, CAST(i AS INTEGER) AS message_index,
       CAST(x AS VARCHAR) AS message, CASE WHEN json_type(x) = 'ARRAY' THEN CAST(json_array_length(x) AS INTEGER) END AS n_items
FROM e
