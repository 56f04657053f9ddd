-- Status-200 pages whose totals or item counts disagree with their run's first page.
WITH d AS (SELECT * FROM feed_pages QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY landed_at DESC) = 1),
fr AS (SELECT * FROM d WHERE start_page IS NULL QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY requested_at, fetch_id) = 1),
t AS (SELECT run_id, CAST(CAST(json_extract_string(body, '$.pagination.total_result') AS DOUBLE) AS BIGINT) AS t0 FROM fr WHERE status = 200),
pg AS (SELECT d.fetch_id, d.run_id, d.start_page, t.t0,
              CAST(CAST(json_extract_string(d.body, '$.pagination.total_result') AS DOUBLE) AS BIGINT) AS total,
              json_type(d.body, '$.pagination.total_result') = 'VARCHAR' AS as_text,
              coalesce(json_array_length(d.body, '$.line_reports'), 0) AS items,
              greatest(0, least(d.page_size, t.t0 - coalesce(d.start_page, 0) * d.page_size)) AS expected
       FROM d JOIN t USING (run_id) WHERE d.status = 200),
c AS (SELECT fetch_id, run_id, start_page, total IS DISTINCT FROM t0 AS total_drift, items <> expected AS item_mismatch,
             coalesce(as_text, false) AS total_as_text FROM pg)
SELECT * FROM c WHERE total_drift OR item_mismatch OR total_as_text
