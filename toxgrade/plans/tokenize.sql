-- Tokens of the normalised text: split at every single whitespace character,
-- trailing empty tokens dropped, '' giving one empty token.
WITH docs AS (
  SELECT DISTINCT ON (id) id, coalesce(trim(lower(comment_text), ' '), '') AS t FROM comment_corpus
), split AS (
  SELECT id,
         CASE WHEN t = '' THEN ['']
              WHEN regexp_replace(t, '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE regexp_split_to_array(lower(regexp_replace(t, '[ \t\n\x0B\f\r]+$', '')),
                                         '[ \t\n\x0B\f\r]')
         END AS toks
  FROM docs
), tokens AS (
  SELECT id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS token
  FROM split
)
SELECT id, position, token FROM tokens
