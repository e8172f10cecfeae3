-- Every level of the labelled train side cut to the rarest level's size,
-- keeping the rows with the smallest md5('7:' || id).
WITH l AS (
  SELECT id, CAST(toxic AS DOUBLE) + CAST(severe_toxic AS DOUBLE) + CAST(obscene AS DOUBLE) + CAST(threat AS DOUBLE) + CAST(insult AS DOUBLE) + CAST(identity_hate AS DOUBLE) AS toxicity_level FROM comment_corpus WHERE CAST(CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS BIGINT) % 100 AS INTEGER) < 80
), k AS (
  SELECT * FROM l WHERE toxicity_level IS NOT NULL
), m AS (
  SELECT min(c) AS m FROM (SELECT count(*) AS c FROM k GROUP BY toxicity_level)
)
SELECT id, toxicity_level FROM (
  SELECT id, toxicity_level,
         row_number() OVER (PARTITION BY toxicity_level ORDER BY md5('7:' || id)) AS r
  FROM k)
WHERE r <= (SELECT m FROM m)
