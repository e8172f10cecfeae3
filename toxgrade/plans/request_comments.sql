-- One row per text of each accepted request, positions in request order.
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
)
, reqs AS (
  SELECT DISTINCT ON (request_id) * FROM score_requests
), routed AS (
  SELECT request_id, received_at,
         -- DuckDB evaluates JSON functions on every row, so invalid bodies become 'null' first
         CAST(CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END AS JSON) AS body,
         CASE WHEN regexp_full_match(path, '/predict/[^/]+') THEN 'single'
              WHEN regexp_full_match(path, '/predict/[^/]+/batch') THEN 'batch' END AS route,
         CASE WHEN regexp_full_match(path, '/predict/[^/]+') OR regexp_full_match(path, '/predict/[^/]+/batch')
              THEN regexp_extract(path, '^/predict/([^/]+)', 1) END AS version,
         coalesce(json_valid(body), false)
           AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END) = 'OBJECT'
           AS is_object
  FROM reqs
), checked AS (
  SELECT r.*,
         CASE WHEN NOT is_object THEN false
              WHEN route = 'single' THEN coalesce(json_type(body, '$.text') = 'VARCHAR', false)
              ELSE coalesce(json_type(body, '$.comments') = 'ARRAY'
                            AND (json_array_length(body, '$.comments') = 0
                                 OR list_bool_and(list_transform(json_extract(body, '$.comments[*]'),
                                                                 lambda x: json_type(x) = 'VARCHAR'))),
                            false)
         END AS body_ok
  FROM routed r
), status AS (
  SELECT c.*,
         CASE WHEN route IS NULL THEN 'bad_path'
              WHEN NOT body_ok THEN 'bad_body'
              WHEN version NOT IN (SELECT version FROM checks WHERE loadable) THEN 'unknown_version'
              ELSE 'ok' END AS status
  FROM checked c
), texts AS (
  SELECT request_id, version, received_at,
         CASE WHEN route = 'single' THEN [json_extract_string(body, '$.text')]
              ELSE json_extract_string(body, '$.comments[*]') END AS t
  FROM status WHERE status = 'ok'
)
SELECT request_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, version,
       unnest(t) AS comment_text, timezone('UTC', received_at) AS received_at
FROM texts
