-- The five held-out labelled rows with the smallest ids (copies once).
SELECT DISTINCT id, coalesce(trim(lower(comment_text), ' '), '') AS comment_text,
       label AS toxicity_level, prediction
FROM (
  SELECT id, comment_text, CAST(toxic AS DOUBLE) + CAST(severe_toxic AS DOUBLE) + CAST(obscene AS DOUBLE) + CAST(threat AS DOUBLE) + CAST(insult AS DOUBLE) + CAST(identity_hate AS DOUBLE) AS label, CAST(toxic AS DOUBLE) + CAST(severe_toxic AS DOUBLE) + CAST(obscene AS DOUBLE) + CAST(insult AS DOUBLE) AS prediction
  FROM comment_corpus
  WHERE CAST(CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS BIGINT) % 100 AS INTEGER) >= 80
) WHERE label IS NOT NULL
ORDER BY id LIMIT 5
