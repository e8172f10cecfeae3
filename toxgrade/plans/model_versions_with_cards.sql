-- Catalogue with load status, card metrics and settings, every version listed.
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
), stages AS (
  SELECT DISTINCT version, regexp_extract(rel, '^(stages/[^/]+)/', 1) AS stage
  FROM files WHERE regexp_matches(rel, '^stages/[^/]+/')
), required AS (
  SELECT version, 'metadata/part-00000' AS part FROM cat
  UNION ALL SELECT version, stage || '/metadata/part-00000' FROM stages
  UNION ALL SELECT version, stage || '/data/' FROM stages
    WHERE regexp_matches(regexp_replace(substr(stage, 8), '^[0-9]+_', ''), '^(IDF|LogisticRegression)')
), missing AS (
  SELECT r.version, r.part FROM required r
  WHERE NOT EXISTS (
    SELECT 1 FROM files f WHERE f.version = r.version AND (
      (NOT ends_with(r.part, '/data/')
       AND regexp_full_match(f.rel, replace(r.part, '.', '\.') || '([-.][^/]*)?'))
      OR (ends_with(r.part, '/data/') AND starts_with(f.rel, r.part || 'part-')
          AND strpos(substr(f.rel, length(r.part) + 1), '/') = 0)))
), checks AS (
  SELECT c.version, c.path, CAST(coalesce(s.n, 0) AS INTEGER) AS stages,
         coalesce(m.cnt, 0) = 0 AND coalesce(s.n, 0) > 0 AS loadable,
         coalesce(m.parts, CAST([] AS VARCHAR[])) AS missing
  FROM cat c
  LEFT JOIN (SELECT version, count(*) AS n FROM stages GROUP BY version) s USING (version)
  LEFT JOIN (SELECT version, count(*) AS cnt, list_sort(list(part)) AS parts FROM missing GROUP BY version) m
    USING (version)
), lines AS (
  SELECT version, path, unnest(string_split(coalesce(content, ''), chr(10))) AS line
  FROM files WHERE rel = 'README.txt'
), fields AS (
  SELECT version, path,
         regexp_replace(split_part(line, ': ', 1), '^\s+|\s+$', '', 'g') AS name,
         regexp_replace(substr(line, strpos(line, ': ') + 2), '^\s+|\s+$', '', 'g') AS value
  FROM lines WHERE strpos(line, ': ') > 0
), card AS (
  SELECT f.version, f.path,
         max(CASE WHEN name = 'Model' THEN value END) AS model,
         try_strptime(max(CASE WHEN name = 'Saved on' THEN value END), '%Y-%m-%d %H:%M:%S') AS saved_on,
         TRY_CAST(max(CASE WHEN name = 'Accuracy' THEN value END) AS DOUBLE) AS accuracy,
         TRY_CAST(max(CASE WHEN name = 'F1 Score' THEN value END) AS DOUBLE) AS f1,
         max(CASE WHEN name = 'Training approach' THEN value END) AS training_approach
  FROM (SELECT DISTINCT version, path FROM files WHERE rel = 'README.txt') f
  LEFT JOIN fields USING (version, path)
  GROUP BY f.version, f.path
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
SELECT c.version, c.timestamp, k.loadable, d.accuracy, d.f1, d.training_approach, s.num_features, s.family
FROM cat c
LEFT JOIN checks k USING (version)
LEFT JOIN card d USING (version)
LEFT JOIN conf s USING (version)
