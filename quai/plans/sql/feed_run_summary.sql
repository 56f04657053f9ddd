-- Per ingest run: planned, fetched, landed and published.
WITH d AS (SELECT * FROM feed_pages QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY landed_at DESC) = 1),
fr AS (SELECT * FROM d WHERE start_page IS NULL QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY requested_at, fetch_id) = 1),
t AS (SELECT run_id, status AS first_status, page_size,
             CASE WHEN status = 200 THEN CAST(CAST(json_extract_string(body, '$.pagination.total_result') AS DOUBLE) AS BIGINT) END AS tr FROM fr),
r AS (SELECT run_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS fetches,
             count(DISTINCT CASE WHEN status = 200 THEN coalesce(start_page, 0) END) AS ok_pages,
             coalesce(sum(CASE WHEN status = 200 THEN coalesce(json_array_length(body, '$.line_reports'), 0) END), 0) AS line_reports,
             max(epoch(landed_at) - epoch(requested_at)) AS max_delay_s FROM d GROUP BY run_id)
SELECT r.run_id, started_at, ended_at, fetches, ok_pages, first_status, tr AS total_result,
       CASE WHEN tr IS NOT NULL THEN 1 + tr // page_size ELSE 1 END AS planned_pages,
       CAST(line_reports AS BIGINT) AS line_reports, max_delay_s
FROM r LEFT JOIN t USING (run_id)
