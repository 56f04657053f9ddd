-- One row per element of each record's JSON array payload.
WITH t AS (SELECT topic, "partition", "offset", decode(value) AS s FROM topic_log WHERE value IS NOT NULL),
a AS (SELECT *, CAST(json_extract(s, '$[*]') AS JSON[]) AS xs FROM t WHERE json_valid(s) AND json_type(s) = 'ARRAY'),
e AS (SELECT topic, "partition", "offset", generate_subscripts(xs, 1) - 1 AS i, unnest(xs) AS x FROM a)
SELECT topic, "partition", "offset", CAST(i AS INTEGER) AS item_index,
       CASE WHEN json_type(x) = 'OBJECT' THEN x->>'$.id' END AS item_id, CAST(x AS VARCHAR) AS item
FROM e
