-- Payloads published two or more times in a topic.
SELECT topic, sha256(value) AS value_sha256, count(*) AS copies,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset, count(*) - 1 AS extra
FROM topic_log WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) >= 2
