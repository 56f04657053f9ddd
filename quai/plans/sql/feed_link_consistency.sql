-- Status-200 pages where disruptions, disruption links and impacts differ, or links are absent.
WITH d AS (SELECT * FROM feed_pages WHERE status = 200 QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY landed_at DESC) = 1),
s AS (SELECT fetch_id, run_id,
             list_distinct(coalesce(CAST(json_extract_string(body, '$.disruptions[*].id') AS VARCHAR[]), [])) AS dd,
             json_extract(body, '$.links') IS NULL OR json_type(body, '$.links') = 'NULL' AS links_absent,
             list_distinct(flatten(coalesce(CAST(json_extract(body, '$.line_reports[*].impacts') AS VARCHAR[][]), []))) AS ii,
             CAST(json_extract(body, '$.links[*]') AS JSON[]) AS lk
      FROM d),
s2 AS (SELECT *, list_distinct(coalesce(list_transform(list_filter(lk, lambda x: json_extract_string(x, '$.rel') = 'disruptions'),
                                              lambda x: json_extract_string(x, '$.id')), [])) AS ll FROM s),
c AS (SELECT fetch_id, run_id,
             CAST(len(list_filter(dd, lambda x: NOT list_contains(ll, x))) AS BIGINT) AS missing_links,
             CAST(len(list_filter(ll, lambda x: NOT list_contains(dd, x))) AS BIGINT) AS dangling_links,
             CAST(len(list_filter(ii, lambda x: NOT list_contains(dd, x))) AS BIGINT) AS dangling_impacts,
             len(list_filter(dd, lambda x: NOT list_contains(ii, x))) AS unimpacted, links_absent FROM s2)
SELECT fetch_id, run_id, missing_links, dangling_links, dangling_impacts, links_absent FROM c
WHERE missing_links + dangling_links + dangling_impacts + unimpacted > 0 OR links_absent
