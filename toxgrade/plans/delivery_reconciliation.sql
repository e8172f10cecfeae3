-- Reports matched with distinct topic records; all five statuses listed.
WITH rec AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset",
         CAST(key AS VARCHAR) AS record_key
  FROM comment_messages
), ok AS (
  SELECT topic, partition, "offset", key AS report_key FROM delivery_reports WHERE error IS NULL
), m AS (
  SELECT CASE WHEN ok.topic IS NULL THEN 'unreported'
              WHEN rec.topic IS NULL THEN 'missing'
              WHEN ok.report_key IS NOT DISTINCT FROM rec.record_key THEN 'present'
              ELSE 'key_mismatch' END AS status
  FROM ok FULL OUTER JOIN rec
    ON ok.topic = rec.topic AND ok.partition = rec.partition AND ok."offset" = rec."offset"
  UNION ALL
  SELECT 'failed' FROM delivery_reports WHERE error IS NOT NULL
), s AS (
  SELECT * FROM (VALUES ('present'), ('key_mismatch'), ('missing'), ('failed'), ('unreported')) AS v(status)
)
SELECT s.status, (SELECT count(*) FROM m WHERE m.status = s.status) AS messages FROM s
