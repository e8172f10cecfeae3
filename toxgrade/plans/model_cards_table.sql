-- Model cards parsed into rows; versions without a card give none.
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
)
SELECT version, path, model, saved_on, accuracy, f1, training_approach FROM card
