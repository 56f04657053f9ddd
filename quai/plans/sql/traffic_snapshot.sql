-- Line reports of the latest first page (assumes it is not an HTTP error).
WITH c AS (SELECT * FROM feed_pages WHERE start_page IS NULL ORDER BY requested_at DESC, fetch_id DESC LIMIT 1),
a AS (SELECT fetch_id, body, CAST(json_extract(body, '$.line_reports[*]') AS JSON[]) AS r FROM c WHERE status < 400),
e AS (SELECT fetch_id, body, generate_subscripts(r, 1) - 1 AS i, unnest(r) AS x FROM a)
SELECT CAST(i AS INTEGER) AS position, json_extract_string(x, '$.line.id') AS line_ref,
       json_extract_string(x, '$.line.code') AS code, json_extract_string(x, '$.line.name') AS name,
       CAST(coalesce(json_array_length(x, '$.impacts'), 0) AS INTEGER) AS n_impacts,
       CAST(CAST(json_extract_string(body, '$.pagination.total_result') AS DOUBLE) AS BIGINT) AS total_result, fetch_id
FROM e
