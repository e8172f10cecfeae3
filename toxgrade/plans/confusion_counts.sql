-- Held-out rows per (label, rule prediction).
WITH t AS (
  SELECT id, comment_text, CAST(toxic AS DOUBLE) + CAST(severe_toxic AS DOUBLE) + CAST(obscene AS DOUBLE) + CAST(threat AS DOUBLE) + CAST(insult AS DOUBLE) + CAST(identity_hate AS DOUBLE) AS label, CAST(toxic AS DOUBLE) + CAST(severe_toxic AS DOUBLE) + CAST(obscene AS DOUBLE) + CAST(insult AS DOUBLE) AS prediction
  FROM comment_corpus
  WHERE CAST(CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS BIGINT) % 100 AS INTEGER) >= 80
)
SELECT label, prediction, count(*) AS rows FROM t WHERE label IS NOT NULL GROUP BY label, prediction
