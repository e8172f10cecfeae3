-- Buckets are MurmurHash3 x86 32-bit (seed 42) of each token's UTF-8 bytes, non-negative modulo N.
-- Buckets of 10,000 and 15,000 holding two or more distinct filtered tokens.
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(trim(lower(comment_text), ' '), '') AS t FROM comment_corpus
), split AS (
  SELECT doc,
         CASE WHEN t = '' THEN ['']
              WHEN regexp_replace(t, '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE regexp_split_to_array(lower(regexp_replace(t, '[ \t\n\x0B\f\r]+$', '')),
                                         '[ \t\n\x0B\f\r]')
         END AS toks
  FROM docs
), stop_words AS (
  -- the English stop list of the trained models' stop-word stage (181 words)
  SELECT unnest([
    'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself',
    'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its',
    'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom',
    'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being',
    'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but',
    'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about',
    'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to',
    'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then',
    'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few',
    'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than',
    'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll',
    'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d',
    'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve',
    'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t',
    'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t',
    'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s',
    'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s',
    'would'
  ]) AS word
), src AS (
  SELECT doc, unnest(toks) AS token FROM split
), kept AS (
  SELECT doc, token FROM src WHERE lower(token) NOT IN (SELECT word FROM stop_words)
), toks AS (SELECT DISTINCT token FROM kept),
bytes AS (
  SELECT token, hex(encode(token)) AS h, octet_length(encode(token)) AS n FROM toks
), words AS (
  SELECT token, n,
    list_transform(range(0, n // 4), lambda i:
      CAST(('0x' || substr(h, 8 * i + 7, 2) || substr(h, 8 * i + 5, 2) || substr(h, 8 * i + 3, 2)
            || substr(h, 8 * i + 1, 2)) AS BIGINT)) AS blocks,
    CAST(coalesce(TRY_CAST(('0x' || coalesce(substr(h, 8 * (n // 4) + 5, 2), '') || coalesce(substr(h, 8 * (n // 4) + 3, 2), '')
          || coalesce(substr(h, 8 * (n // 4) + 1, 2), '')) AS BIGINT), 0) AS BIGINT) AS tail
  FROM bytes
), mixed AS (
  SELECT token, n,
    list_transform(blocks, lambda k: (((((CAST(k AS HUGEINT) * 3432918353) % 4294967296) << 15)
        | (((CAST(k AS HUGEINT) * 3432918353) % 4294967296) >> 17)) % 4294967296 * 461845907) % 4294967296) AS mk,
    (((((CAST(tail AS HUGEINT) * 3432918353) % 4294967296) << 15)
        | (((CAST(tail AS HUGEINT) * 3432918353) % 4294967296) >> 17)) % 4294967296 * 461845907) % 4294967296 AS mt
  FROM words
), folded AS (
  SELECT token, n, mt,
    list_reduce(list_prepend(CAST(42 AS HUGEINT), mk), lambda h, k:
      (((xor(h, k) << 13) | (xor(h, k) >> 19)) % 4294967296 * 5 + 3864292196) % 4294967296) AS h1
  FROM mixed
), fin AS (
  SELECT token, xor(xor(h1, mt), n) AS h2 FROM folded
), f1 AS (SELECT token, xor(h2, h2 >> 16) * 2246822507 % 4294967296 AS h FROM fin),
f2 AS (SELECT token, xor(h, h >> 13) * 3266489909 % 4294967296 AS h FROM f1),
f3 AS (SELECT token, xor(h, h >> 16) AS h FROM f2),
hashed AS (SELECT token, CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS BIGINT) AS signed FROM f3)
, occ AS (
  SELECT token, count(*) AS occurrences FROM kept GROUP BY token
), b AS (
  SELECT n.n AS num_buckets, CAST(((h.signed % n.n) + n.n) % n.n AS INTEGER) AS bucket, o.token, o.occurrences
  FROM occ o JOIN hashed h USING (token), (VALUES (10000), (15000)) AS n(n)
)
SELECT CAST(num_buckets AS INTEGER) AS num_buckets, bucket, count(*) AS distinct_tokens,
       CAST(sum(occurrences) AS BIGINT) AS occurrences
FROM b GROUP BY num_buckets, bucket HAVING count(*) >= 2
