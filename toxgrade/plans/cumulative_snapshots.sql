-- Snapshot k = first k*B rows in publishing order (id, then the other columns); B = 53190.
WITH n AS (
  SELECT id, row_number() OVER (ORDER BY id NULLS FIRST, comment_text NULLS FIRST, toxic NULLS FIRST,
           severe_toxic NULLS FIRST, obscene NULLS FIRST, threat NULLS FIRST, insult NULLS FIRST,
           identity_hate NULLS FIRST) - 1 AS seq
  FROM comment_corpus
), k AS (
  SELECT count(*) // 53190 AS k FROM comment_corpus
)
SELECT CAST(r.b AS INTEGER) AS batch_number, n.seq, n.id
FROM n, k, range(1, k.k + 1) AS r(b)
WHERE n.seq < r.b * 53190
