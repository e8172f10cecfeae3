-- IDF of each snapshot's train side (B = 53190): document frequency per (snapshot, bucket) and
-- ln((m_k + 1) / (df + 1)); buckets are MurmurHash3 x86 32-bit (seed 42), modulo 15,000.
WITH rec AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM comment_messages
), txt AS (
  SELECT *, try(decode(value)) AS t FROM rec
), classified AS (
  SELECT *,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN t IS NULL THEN 'not_utf8'
              WHEN NOT coalesce(json_valid(t), false) THEN 'not_json_object'
              WHEN json_type(CASE WHEN coalesce(json_valid(t), false) THEN t ELSE 'null' END) <> 'OBJECT'
                THEN 'not_json_object'
         END AS reason,
         -- DuckDB evaluates JSON functions on every row, so bad values become an empty object first
         CAST(CASE WHEN coalesce(json_valid(t), false)
                        AND json_type(CASE WHEN coalesce(json_valid(t), false) THEN t ELSE 'null' END) = 'OBJECT'
                   THEN t ELSE '{}' END AS JSON) AS j
  FROM txt
), decoded AS (
  SELECT topic, partition, "offset", key, value, timestamp, reason,
         CASE WHEN json_type(j, '$.comment_text') = 'VARCHAR'
              THEN json_extract_string(j, '$.comment_text') END AS comment_text,
         CASE json_type(j, '$.toxic')
           WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.toxic') AS INTEGER)
           WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.toxic') AS INTEGER)
           WHEN 'DOUBLE' THEN CASE WHEN isfinite(CAST(json_extract(j, '$.toxic') AS DOUBLE))
                                    AND CAST(json_extract(j, '$.toxic') AS DOUBLE) = floor(CAST(json_extract(j, '$.toxic') AS DOUBLE))
                                   THEN TRY_CAST(CAST(json_extract(j, '$.toxic') AS DOUBLE) AS INTEGER) END
           WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.toxic'), '-?[0-9]+')
                                    THEN TRY_CAST(json_extract_string(j, '$.toxic') AS INTEGER) END
         END AS toxic,
         CASE json_type(j, '$.severe_toxic')
           WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.severe_toxic') AS INTEGER)
           WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.severe_toxic') AS INTEGER)
           WHEN 'DOUBLE' THEN CASE WHEN isfinite(CAST(json_extract(j, '$.severe_toxic') AS DOUBLE))
                                    AND CAST(json_extract(j, '$.severe_toxic') AS DOUBLE) = floor(CAST(json_extract(j, '$.severe_toxic') AS DOUBLE))
                                   THEN TRY_CAST(CAST(json_extract(j, '$.severe_toxic') AS DOUBLE) AS INTEGER) END
           WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.severe_toxic'), '-?[0-9]+')
                                    THEN TRY_CAST(json_extract_string(j, '$.severe_toxic') AS INTEGER) END
         END AS severe_toxic,
         CASE json_type(j, '$.obscene')
           WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.obscene') AS INTEGER)
           WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.obscene') AS INTEGER)
           WHEN 'DOUBLE' THEN CASE WHEN isfinite(CAST(json_extract(j, '$.obscene') AS DOUBLE))
                                    AND CAST(json_extract(j, '$.obscene') AS DOUBLE) = floor(CAST(json_extract(j, '$.obscene') AS DOUBLE))
                                   THEN TRY_CAST(CAST(json_extract(j, '$.obscene') AS DOUBLE) AS INTEGER) END
           WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.obscene'), '-?[0-9]+')
                                    THEN TRY_CAST(json_extract_string(j, '$.obscene') AS INTEGER) END
         END AS obscene,
         CASE json_type(j, '$.threat')
           WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.threat') AS INTEGER)
           WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.threat') AS INTEGER)
           WHEN 'DOUBLE' THEN CASE WHEN isfinite(CAST(json_extract(j, '$.threat') AS DOUBLE))
                                    AND CAST(json_extract(j, '$.threat') AS DOUBLE) = floor(CAST(json_extract(j, '$.threat') AS DOUBLE))
                                   THEN TRY_CAST(CAST(json_extract(j, '$.threat') AS DOUBLE) AS INTEGER) END
           WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.threat'), '-?[0-9]+')
                                    THEN TRY_CAST(json_extract_string(j, '$.threat') AS INTEGER) END
         END AS threat,
         CASE json_type(j, '$.insult')
           WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.insult') AS INTEGER)
           WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.insult') AS INTEGER)
           WHEN 'DOUBLE' THEN CASE WHEN isfinite(CAST(json_extract(j, '$.insult') AS DOUBLE))
                                    AND CAST(json_extract(j, '$.insult') AS DOUBLE) = floor(CAST(json_extract(j, '$.insult') AS DOUBLE))
                                   THEN TRY_CAST(CAST(json_extract(j, '$.insult') AS DOUBLE) AS INTEGER) END
           WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.insult'), '-?[0-9]+')
                                    THEN TRY_CAST(json_extract_string(j, '$.insult') AS INTEGER) END
         END AS insult,
         CASE json_type(j, '$.identity_hate')
           WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.identity_hate') AS INTEGER)
           WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.identity_hate') AS INTEGER)
           WHEN 'DOUBLE' THEN CASE WHEN isfinite(CAST(json_extract(j, '$.identity_hate') AS DOUBLE))
                                    AND CAST(json_extract(j, '$.identity_hate') AS DOUBLE) = floor(CAST(json_extract(j, '$.identity_hate') AS DOUBLE))
                                   THEN TRY_CAST(CAST(json_extract(j, '$.identity_hate') AS DOUBLE) AS INTEGER) END
           WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.identity_hate'), '-?[0-9]+')
                                    THEN TRY_CAST(json_extract_string(j, '$.identity_hate') AS INTEGER) END
         END AS identity_hate,
         NOT list_contains(json_keys(j), 'comment_text') AS text_absent,
         (json_type(j, '$.comment_text') = 'NULL' OR (json_type(j, '$.comment_text') = 'DOUBLE' AND isnan(CAST(json_extract(j, '$.comment_text') AS DOUBLE)))) AS text_null,
         (json_type(j, '$.comment_text') NOT IN ('NULL', 'VARCHAR') AND NOT (json_type(j, '$.comment_text') = 'DOUBLE' AND isnan(CAST(json_extract(j, '$.comment_text') AS DOUBLE))))
           AS text_not_string,
         (NOT list_contains(json_keys(j), 'toxic') OR NOT list_contains(json_keys(j), 'severe_toxic') OR NOT list_contains(json_keys(j), 'obscene') OR NOT list_contains(json_keys(j), 'threat') OR NOT list_contains(json_keys(j), 'insult') OR NOT list_contains(json_keys(j), 'identity_hate')) AS flag_absent,
         ((json_type(j, '$.toxic') = 'NULL' OR (json_type(j, '$.toxic') = 'DOUBLE' AND isnan(CAST(json_extract(j, '$.toxic') AS DOUBLE)))) OR (json_type(j, '$.severe_toxic') = 'NULL' OR (json_type(j, '$.severe_toxic') = 'DOUBLE' AND isnan(CAST(json_extract(j, '$.severe_toxic') AS DOUBLE)))) OR (json_type(j, '$.obscene') = 'NULL' OR (json_type(j, '$.obscene') = 'DOUBLE' AND isnan(CAST(json_extract(j, '$.obscene') AS DOUBLE)))) OR (json_type(j, '$.threat') = 'NULL' OR (json_type(j, '$.threat') = 'DOUBLE' AND isnan(CAST(json_extract(j, '$.threat') AS DOUBLE)))) OR (json_type(j, '$.insult') = 'NULL' OR (json_type(j, '$.insult') = 'DOUBLE' AND isnan(CAST(json_extract(j, '$.insult') AS DOUBLE)))) OR (json_type(j, '$.identity_hate') = 'NULL' OR (json_type(j, '$.identity_hate') = 'DOUBLE' AND isnan(CAST(json_extract(j, '$.identity_hate') AS DOUBLE))))) AS flag_null,
         (json_type(j, '$.toxic') = 'VARCHAR' OR json_type(j, '$.severe_toxic') = 'VARCHAR' OR json_type(j, '$.obscene') = 'VARCHAR' OR json_type(j, '$.threat') = 'VARCHAR' OR json_type(j, '$.insult') = 'VARCHAR' OR json_type(j, '$.identity_hate') = 'VARCHAR') AS flag_as_string,
         ((json_type(j, '$.toxic') = 'DOUBLE' AND NOT (json_type(j, '$.toxic') = 'DOUBLE' AND isnan(CAST(json_extract(j, '$.toxic') AS DOUBLE)))) OR (json_type(j, '$.severe_toxic') = 'DOUBLE' AND NOT (json_type(j, '$.severe_toxic') = 'DOUBLE' AND isnan(CAST(json_extract(j, '$.severe_toxic') AS DOUBLE)))) OR (json_type(j, '$.obscene') = 'DOUBLE' AND NOT (json_type(j, '$.obscene') = 'DOUBLE' AND isnan(CAST(json_extract(j, '$.obscene') AS DOUBLE)))) OR (json_type(j, '$.threat') = 'DOUBLE' AND NOT (json_type(j, '$.threat') = 'DOUBLE' AND isnan(CAST(json_extract(j, '$.threat') AS DOUBLE)))) OR (json_type(j, '$.insult') = 'DOUBLE' AND NOT (json_type(j, '$.insult') = 'DOUBLE' AND isnan(CAST(json_extract(j, '$.insult') AS DOUBLE)))) OR (json_type(j, '$.identity_hate') = 'DOUBLE' AND NOT (json_type(j, '$.identity_hate') = 'DOUBLE' AND isnan(CAST(json_extract(j, '$.identity_hate') AS DOUBLE))))) AS flag_with_fraction_syntax,
         len(list_filter(json_keys(j), lambda k: k NOT IN ('comment_text', 'toxic', 'severe_toxic', 'obscene', 'threat', 'insult', 'identity_hate'))) > 0
           AS extra_field
  FROM classified
), good AS (
  SELECT *, row_number() OVER (ORDER BY partition, "offset", topic) - 1 AS seq
  FROM decoded WHERE reason IS NULL
), k AS (
  SELECT count(*) // 53190 AS k FROM good
), snap AS (
  SELECT CAST(r.b AS INTEGER) AS batch_number, g.*
  FROM good g, k, range(1, k.k + 1) AS r(b)
  WHERE g.seq < r.b * 53190
), train AS (
  SELECT batch_number, seq, coalesce(trim(lower(comment_text), ' '), '') AS t FROM snap WHERE CASE WHEN CAST(CAST(('0x' || substr(md5('42:' || CAST(seq AS VARCHAR)), 1, 8)) AS BIGINT) % 100 AS INTEGER) < 80 THEN 'train' ELSE 'test' END = 'train'
), m AS (
  SELECT batch_number, count(*) AS m FROM train GROUP BY batch_number
), docs AS (
  SELECT DISTINCT seq AS doc, t FROM train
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
hashed AS (SELECT token, CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS BIGINT) AS signed FROM f3), doc_buckets AS (
  SELECT DISTINCT k.doc, CAST(((h.signed % 15000) + 15000) % 15000 AS INTEGER) AS bucket
  FROM kept k JOIN hashed h USING (token)
)
SELECT tr.batch_number, b.bucket, count(*) AS doc_freq,
       ln((m.m + 1.0) / (count(*) + 1.0)) AS idf
FROM train tr JOIN doc_buckets b ON b.doc = tr.seq JOIN m USING (batch_number)
GROUP BY tr.batch_number, b.bucket, m.m
