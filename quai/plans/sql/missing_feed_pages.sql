-- Planned pages without a status-200 response, with attempts and the last status.
WITH d AS (SELECT * FROM feed_pages QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY landed_at DESC) = 1),
fr AS (SELECT * FROM d WHERE start_page IS NULL QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY requested_at, fetch_id) = 1),
t AS (SELECT run_id, page_size, CAST(CAST(json_extract_string(body, '$.pagination.total_result') AS DOUBLE) AS BIGINT) AS tr
      FROM fr WHERE status = 200),
p AS (SELECT run_id, unnest(range(1, tr // page_size + 1)) AS sp FROM t),
a AS (SELECT run_id, start_page, count(*) AS attempts, bool_or(status = 200) AS ok,
             arg_max(status, (requested_at, fetch_id)) AS last_status FROM d WHERE start_page IS NOT NULL GROUP BY ALL)
SELECT p.run_id, CAST(p.sp AS INTEGER) AS start_page, coalesce(a.attempts, 0) AS attempts, a.last_status
FROM p LEFT JOIN a ON a.run_id = p.run_id AND a.start_page = p.sp
WHERE NOT coalesce(a.ok, false)
