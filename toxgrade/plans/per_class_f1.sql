-- Support, predicted, true positives, precision, recall and F1 per level.
WITH t AS (
  SELECT * FROM (
  SELECT id, comment_text, CAST(toxic AS DOUBLE) + CAST(severe_toxic AS DOUBLE) + CAST(obscene AS DOUBLE) + CAST(threat AS DOUBLE) + CAST(insult AS DOUBLE) + CAST(identity_hate AS DOUBLE) AS label, CAST(toxic AS DOUBLE) + CAST(severe_toxic AS DOUBLE) + CAST(obscene AS DOUBLE) + CAST(insult AS DOUBLE) AS prediction
  FROM comment_corpus
  WHERE CAST(CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS BIGINT) % 100 AS INTEGER) >= 80
  ) WHERE label IS NOT NULL
), lv AS (
  SELECT label AS level FROM t UNION SELECT prediction FROM t
), c AS (
  SELECT lv.level,
         (SELECT count(*) FROM t WHERE t.label = lv.level) AS support,
         (SELECT count(*) FROM t WHERE t.prediction = lv.level) AS predicted,
         (SELECT count(*) FROM t WHERE t.label = lv.level AND t.prediction = lv.level) AS true_positives
  FROM lv
)
SELECT level, support, predicted, true_positives,
       CASE WHEN predicted > 0 THEN true_positives / predicted ELSE 0.0 END AS precision,
       CASE WHEN support > 0 THEN true_positives / support ELSE 0.0 END AS recall,
       CASE WHEN support + predicted > 0 THEN 2.0 * true_positives / (support + predicted) ELSE 0.0 END AS f1
FROM c
