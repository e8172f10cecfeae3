-- Model directories below models/, numbered v1.0, v1.1, ... by timestamp, then name.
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
)
SELECT version, path, timestamp, try_strptime(timestamp, '%Y%m%d_%H%M%S') AS saved_at FROM cat
