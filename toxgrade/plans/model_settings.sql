-- Settings from each version's saved stage metadata.
WITH cat AS (
  SELECT 'v1.' || CAST(row_number() OVER (ORDER BY ts, name) - 1 AS VARCHAR) AS version,
         'models/' || name AS path, ts AS timestamp
  FROM (
    SELECT name, regexp_extract(name, '\d{8}_\d{6}') AS ts
    FROM (SELECT DISTINCT split_part(path, '/', 2) AS name FROM model_files
          WHERE starts_with(path, 'models/') AND len(string_split(path, '/')) >= 3)
    WHERE starts_with(name, 'Logistic_Regression_') AND regexp_matches(name, '\d{8}_\d{6}')
  )
), files AS (
  SELECT c.version, c.path, substr(f.path, length(c.path) + 2) AS rel, f.content
  FROM model_files f JOIN cat c ON starts_with(f.path, c.path || '/')
), meta AS (
  SELECT version, string_split(json_extract_string(content, '$.class'), '.')[-1] AS kind, content
  FROM files WHERE regexp_full_match(rel, 'stages/[^/]+/metadata/part-00000([-.][^/]*)?')
), conf AS (
  SELECT c.version,
    CAST(max(CASE WHEN kind = 'HashingTF' THEN json_extract_string(content, '$.paramMap.numFeatures') END) AS INTEGER) AS num_features,
    CAST(max(CASE WHEN kind = 'IDFModel' THEN json_extract_string(content, '$.paramMap.minDocFreq') END) AS INTEGER) AS min_doc_freq,
    max(CASE WHEN kind = 'LogisticRegressionModel' THEN json_extract_string(content, '$.paramMap.family') END) AS family,
    CAST(max(CASE WHEN kind = 'LogisticRegressionModel' THEN json_extract_string(content, '$.paramMap.maxIter') END) AS INTEGER) AS max_iter,
    max(CASE WHEN kind = 'LogisticRegressionModel' THEN json_extract_string(content, '$.paramMap.labelCol') END) AS label_col,
    max(CASE WHEN kind = 'StopWordsRemover' THEN json_extract_string(content, '$.paramMap.locale') END) AS stop_locale,
    (SELECT max(json_extract_string(content, '$.sparkVersion')) FROM files f
      WHERE f.version = c.version AND regexp_full_match(f.rel, 'metadata/part-00000([-.][^/]*)?')) AS spark_version
  FROM cat c LEFT JOIN meta USING (version) GROUP BY c.version
)
SELECT version, num_features, min_doc_freq, family, max_iter, label_col, stop_locale, spark_version FROM conf
