-- Distinct records (copies once) decoded as the consumer does: bad if the value is null,
-- not UTF-8 or not one JSON object (a bare NaN means null); good records numbered by
-- (partition, offset).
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
), cats AS (
  SELECT coalesce(reason, 'good') AS category FROM decoded
  UNION ALL SELECT 'text_absent' FROM decoded WHERE reason IS NULL AND text_absent
  UNION ALL SELECT 'text_null' FROM decoded WHERE reason IS NULL AND text_null
  UNION ALL SELECT 'text_not_string' FROM decoded WHERE reason IS NULL AND text_not_string
  UNION ALL SELECT 'flag_absent' FROM decoded WHERE reason IS NULL AND flag_absent
  UNION ALL SELECT 'flag_null' FROM decoded WHERE reason IS NULL AND flag_null
  UNION ALL SELECT 'flag_as_string' FROM decoded WHERE reason IS NULL AND flag_as_string
  UNION ALL SELECT 'flag_with_fraction_syntax' FROM decoded WHERE reason IS NULL AND flag_with_fraction_syntax
  UNION ALL SELECT 'extra_field' FROM decoded WHERE reason IS NULL AND extra_field
)
SELECT category, count(*) AS records FROM cats GROUP BY category
