-- One row per id: level = sum of the six flags, text lower-cased and stripped of spaces.
SELECT id,
       CAST(toxic AS DOUBLE) + CAST(severe_toxic AS DOUBLE) + CAST(obscene AS DOUBLE) + CAST(threat AS DOUBLE) + CAST(insult AS DOUBLE) + CAST(identity_hate AS DOUBLE) AS toxicity_level,
       coalesce(trim(lower(comment_text), ' '), '') AS comment_text
FROM (SELECT DISTINCT ON (id) * FROM comment_corpus)
