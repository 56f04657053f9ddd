-- Page requests planned from each run's successful first response.
WITH d AS (SELECT * FROM feed_pages QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY landed_at DESC) = 1),
fr AS (SELECT * FROM d WHERE start_page IS NULL QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY requested_at, fetch_id) = 1),
t AS (SELECT run_id, page_size, url, CAST(CAST(json_extract_string(body, '$.pagination.total_result') AS DOUBLE) AS BIGINT) AS tr
      FROM fr WHERE status = 200),
p AS (SELECT *, unnest(range(1, tr // page_size + 1)) AS sp FROM t)
SELECT run_id, CAST(sp AS INTEGER) AS start_page, page_size, tr AS total_result, url || '&start_page=' || sp AS url FROM p
