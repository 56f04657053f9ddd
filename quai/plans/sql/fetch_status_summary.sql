-- Daily requests per status, with landing delays.
WITH d AS (SELECT * FROM feed_pages QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY landed_at DESC) = 1)
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, status, count(*) AS requests, count(DISTINCT run_id) AS runs,
       count(*) FILTER (WHERE epoch(landed_at) - epoch(requested_at) > 3600) AS late,
       max(epoch(landed_at) - epoch(requested_at)) AS max_delay_s
FROM d GROUP BY ALL
