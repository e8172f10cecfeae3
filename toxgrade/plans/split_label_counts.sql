-- Rows per (side, level), every row counted, with the share of the side.
WITH t AS (
  SELECT CASE WHEN CAST(CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS BIGINT) % 100 AS INTEGER) < 80 THEN 'train' ELSE 'test' END AS side, CAST(toxic AS DOUBLE) + CAST(severe_toxic AS DOUBLE) + CAST(obscene AS DOUBLE) + CAST(threat AS DOUBLE) + CAST(insult AS DOUBLE) + CAST(identity_hate AS DOUBLE) AS toxicity_level FROM comment_corpus
)
SELECT side, toxicity_level, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY side) AS share
FROM t GROUP BY side, toxicity_level
