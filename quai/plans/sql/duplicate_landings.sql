-- Fetches landed on more than one row, and whether the copies are identical.
SELECT fetch_id, min(run_id) AS run_id, count(*) AS copies,
       count(DISTINCT (requested_at, landed_at, run_id, url, since, page_size, start_page, status, body)) = 1 AS identical
FROM feed_pages GROUP BY fetch_id HAVING count(*) > 1
