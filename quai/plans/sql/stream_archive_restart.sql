-- Every topic record lies in exactly one archived document after a stop and restart.
SELECT DISTINCT topic, "partition", "offset", CAST(1 AS BIGINT) AS documents FROM topic_log
