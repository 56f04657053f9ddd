-- Landed requests that did not return status 200.
WITH f AS (SELECT * FROM feed_pages QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY landed_at DESC) = 1)
SELECT fetch_id, run_id, url, start_page, status, requested_at,
       CASE WHEN status IS NULL THEN 'no_response' WHEN status BETWEEN 400 AND 499 THEN 'client_error'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error' ELSE 'other' END AS reason,
       start_page IS NULL AS first_page
FROM f WHERE status IS NULL OR status <> 200
