-- One message per distinct status-200 fetch and topic: the body member of that name, or JSON null.
WITH f AS (SELECT * FROM feed_pages WHERE status = 200
           QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY landed_at DESC) = 1)
SELECT fetch_id, run_id, start_page, 'line_reports' AS topic, coalesce(CAST(json_extract(body, '$.line_reports') AS VARCHAR), 'null') AS value FROM f
UNION ALL
SELECT fetch_id, run_id, start_page, 'links', coalesce(CAST(json_extract(body, '$.links') AS VARCHAR), 'null') FROM f
UNION ALL
SELECT fetch_id, run_id, start_page, 'disruptions', coalesce(CAST(json_extract(body, '$.disruptions') AS VARCHAR), 'null') FROM f
