-- Records more than 300 s older than a record at an earlier offset of their partition.
WITH m AS (SELECT topic, "partition", "offset", "timestamp",
                  max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
           FROM topic_log)
SELECT topic, "partition", "offset", "timestamp", epoch(pm) - epoch("timestamp") AS lateness_s
FROM m WHERE epoch(pm) - epoch("timestamp") > 300
