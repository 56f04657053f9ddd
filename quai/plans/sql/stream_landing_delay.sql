-- Per UTC hour of request: distinct fetches, late landings and the largest delay.
WITH d AS (SELECT * FROM feed_pages QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY landed_at) = 1)
SELECT date_trunc('hour', requested_at) AS window_start, count(*) AS fetches,
       count(*) FILTER (WHERE epoch(landed_at) - epoch(requested_at) > 3600) AS late,
       max(epoch(landed_at) - epoch(requested_at)) AS max_delay_s
FROM d GROUP BY ALL
