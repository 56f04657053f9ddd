-- Per topic: archived messages matched in the topic log and records never archived (minified JSON text).
WITH a AS (SELECT regexp_extract(object_key, '^data/([^/]+)/', 1) AS topic, CAST(json(x) AS VARCHAR) AS h
           FROM archive_objects, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS u(x) WHERE json_type(body) = 'ARRAY'),
r AS (SELECT topic, CASE WHEN json_valid(decode(value)) THEN CAST(json(decode(value)) AS VARCHAR) END AS h FROM topic_log),
ac AS (SELECT topic, h, count(*) AS a FROM a GROUP BY ALL),
rc AS (SELECT topic, h, count(*) AS r FROM r GROUP BY ALL),
j AS (SELECT coalesce(ac.topic, rc.topic) AS topic, ac.h AS ah, rc.h AS rh, coalesce(a, 0) AS a, coalesce(r, 0) AS r
      FROM ac FULL JOIN rc ON ac.topic = rc.topic AND ac.h = rc.h)
SELECT topic, CAST(sum(a) AS BIGINT) AS archived, CAST(sum(r) AS BIGINT) AS records,
       CAST(sum(CASE WHEN r > 0 AND ah IS NOT NULL THEN a ELSE 0 END) AS BIGINT) AS archived_matched,
       CAST(sum(CASE WHEN a > 0 AND rh IS NOT NULL THEN r ELSE 0 END) AS BIGINT) AS records_archived,
       CAST(sum(r) - sum(CASE WHEN a > 0 AND rh IS NOT NULL THEN r ELSE 0 END) AS BIGINT) AS records_unarchived
FROM j GROUP BY topic
