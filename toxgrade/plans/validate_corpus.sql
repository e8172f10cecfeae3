-- One row per (id, problem) found, with the number of rows holding the id.
WITH per_id AS (
  SELECT id, count(*) AS copies,
         bool_or(comment_text IS NULL) AS text_null,
         bool_or(comment_text IS NOT NULL
                 AND regexp_full_match(comment_text, '[ \t\n\r\x0B\f\x{00A0}]*')) AS text_blank,
         bool_or(toxic IS NULL OR severe_toxic IS NULL OR obscene IS NULL OR threat IS NULL
                 OR insult IS NULL OR identity_hate IS NULL) AS flag_null,
         bool_or(toxic NOT IN (0, 1) OR severe_toxic NOT IN (0, 1) OR obscene NOT IN (0, 1)
                 OR threat NOT IN (0, 1) OR insult NOT IN (0, 1) OR identity_hate NOT IN (0, 1))
           AS flag_out_of_range
  FROM comment_corpus GROUP BY id
), variants AS (
  SELECT id, count(*) AS n FROM (SELECT DISTINCT * FROM comment_corpus) GROUP BY id
), p AS (
  SELECT id, 'id_repeated' AS problem FROM per_id WHERE copies > 1
  UNION ALL SELECT id, 'text_null' FROM per_id WHERE text_null
  UNION ALL SELECT id, 'text_blank' FROM per_id WHERE text_blank
  UNION ALL SELECT id, 'flag_null' FROM per_id WHERE flag_null
  UNION ALL SELECT id, 'flag_out_of_range' FROM per_id WHERE coalesce(flag_out_of_range, false)
  UNION ALL SELECT id, 'copies_differ' FROM variants WHERE n > 1
)
SELECT p.id, p.problem, per_id.copies FROM p JOIN per_id USING (id)
