-- The loaded tables and their clean views, computed from the raw tables
-- thread_lines, comment_texts and post_records in DuckDB SQL.  It is an
-- independent statement of what the loaders produce (a different JSON
-- parser, a recursive CTE instead of the per-line walk, window functions
-- instead of min-of-struct reductions), used to test the Spark jobs.
-- A report appends its own SELECT to this WITH list.
WITH RECURSIVE
json_lines AS (
  SELECT src_file, line_no, landed_at, line FROM thread_lines WHERE suffix(src_file, '.json')
),
good_lines AS (
  SELECT src_file, line_no, landed_at, CAST(line AS JSON) AS j
  FROM json_lines
  WHERE json_valid(line)
    AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT'
    AND NOT regexp_matches(CAST(json(TRY_CAST(line AS JSON)) AS VARCHAR), '[:,\[]-?(NaN|Infinity)[,\]\}]')
),
roots AS (
  SELECT src_file, line_no, landed_at, j,
         CASE WHEN json_type(j, '$.h_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              THEN json_extract_string(j, '$.h_id') END AS root_id,
         json_type(j, '$.posts') AS posts_type,
         json_type(j, '$.posts.data') AS data_type
  FROM good_lines
),
node_walk(src_file, line_no, landed_at, path, depth, post_id, parent_id, n) AS (
  SELECT src_file, line_no, landed_at, [i::INTEGER], 0, NULL::VARCHAR, NULL::VARCHAR,
         json_extract(j, '$.posts.data[' || i || ']')
  FROM roots, range(CAST(json_array_length(j, '$.posts.data') AS BIGINT)) AS t(i)
  WHERE root_id IS NOT NULL AND posts_type IS NOT NULL AND posts_type <> 'NULL' AND data_type = 'ARRAY'
  UNION ALL
  SELECT c.src_file, c.line_no, c.landed_at, list_append(c.path, i::INTEGER), c.depth + 1,
         CASE WHEN c.depth = 0 THEN json_extract_string(c.n, '$.h_id') ELSE c.post_id END,
         CASE WHEN c.depth = 0 THEN NULL ELSE json_extract_string(c.n, '$.h_id') END,
         json_extract(c.n, '$.comments.data[' || i || ']')
  FROM node_walk AS c, range(CAST(json_array_length(c.n, '$.comments.data') AS BIGINT)) AS t(i)
  WHERE json_type(c.n) = 'OBJECT'
    AND json_type(c.n, '$.h_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(c.n, '$.comments.data') = 'ARRAY'
    AND coalesce(json_type(c.n, '$.up_likes'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(TRY_CAST(json_extract(c.n, '$.up_likes') AS BIGINT), 0) BETWEEN -2147483648 AND 2147483647
    AND coalesce(json_type(c.n, '$.like_count'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(TRY_CAST(json_extract(c.n, '$.like_count') AS BIGINT), 0) BETWEEN -2147483648 AND 2147483647
    AND coalesce(json_type(c.n, '$.comment_count'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(TRY_CAST(json_extract(c.n, '$.comment_count') AS BIGINT), 0) BETWEEN -2147483648 AND 2147483647
    AND (coalesce(json_type(c.n, '$.created_time'), 'NULL') = 'NULL'
         OR (json_type(c.n, '$.created_time') = 'VARCHAR'
             AND regexp_matches(json_extract_string(c.n, '$.created_time'),
                 '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:[.][0-9]+)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$')
             AND left(json_extract_string(c.n, '$.created_time'), 4) <> '0000'
             AND try_strptime(regexp_extract(json_extract_string(c.n, '$.created_time'),
                 '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' ||
                 coalesce(nullif(regexp_extract(json_extract_string(c.n, '$.created_time'),
                 '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 1), ''), '00:00:00'),
                 '%Y-%m-%d %H:%M:%S') IS NOT NULL))
),
node_facts AS (
  SELECT src_file, line_no, landed_at, path, depth, post_id, parent_id, n,
         CASE WHEN json_type(n, '$.h_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              THEN json_extract_string(n, '$.h_id') END AS h_id,
         json_extract_string(n, '$.created_time') AS raw_time,
         json_type(n, '$.created_time') AS time_type,
         try_strptime(regexp_extract(json_extract_string(n, '$.created_time'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1)
             || ' ' || coalesce(nullif(regexp_extract(json_extract_string(n, '$.created_time'),
             '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 1), ''), '00:00:00'),
             '%Y-%m-%d %H:%M:%S') AS parsed_time
  FROM node_walk
),
node_checks AS (
  SELECT *,
    CASE
      WHEN json_type(n) <> 'OBJECT' OR h_id IS NULL
        OR (coalesce(json_type(n, '$.comments'), 'NULL') <> 'NULL'
            AND coalesce(json_type(n, '$.comments.data'), '') <> 'ARRAY') THEN 'missing_key'
      WHEN NOT (coalesce(json_type(n, '$.up_likes'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
            AND coalesce(TRY_CAST(json_extract(n, '$.up_likes') AS BIGINT), 0) BETWEEN -2147483648 AND 2147483647
            AND coalesce(json_type(n, '$.like_count'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
            AND coalesce(TRY_CAST(json_extract(n, '$.like_count') AS BIGINT), 0) BETWEEN -2147483648 AND 2147483647
            AND coalesce(json_type(n, '$.comment_count'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
            AND coalesce(TRY_CAST(json_extract(n, '$.comment_count') AS BIGINT), 0) BETWEEN -2147483648 AND 2147483647)
        THEN 'bad_type'
      WHEN coalesce(time_type, 'NULL') <> 'NULL'
        AND NOT (time_type = 'VARCHAR'
             AND regexp_matches(raw_time,
                 '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:[.][0-9]+)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$')
             AND left(raw_time, 4) <> '0000' AND parsed_time IS NOT NULL) THEN 'bad_time'
    END AS reason
  FROM node_facts
),
flat_nodes AS (
  SELECT src_file, line_no, landed_at,
         CAST(row_number() OVER (PARTITION BY src_file, line_no ORDER BY path) - 1 AS INTEGER) AS ord,
         CASE WHEN depth = 0 THEN h_id ELSE post_id END AS post_id,
         CASE WHEN depth > 0 THEN h_id END AS comment_id,
         parent_id, CAST(depth AS INTEGER) AS depth, raw_time,
         CAST(coalesce(CASE WHEN coalesce(time_type, 'NULL') = 'NULL' THEN NULL ELSE parsed_time END,
                       TIMESTAMP '1970-01-16 00:51:52') AS TIMESTAMP) AS created_time,
         CAST(greatest(coalesce(TRY_CAST(json_extract(n, '$.up_likes') AS BIGINT), 0),
                       coalesce(TRY_CAST(json_extract(n, '$.like_count') AS BIGINT), 0)) AS INTEGER) AS like_count,
         CAST(coalesce(TRY_CAST(json_extract(n, '$.comment_count') AS BIGINT), 0) AS INTEGER) AS comment_count
  FROM node_checks WHERE reason IS NULL
),
thread_rejects AS (
  SELECT src_file, line_no, 'malformed_line' AS reason, NULL::VARCHAR AS node_h_id
  FROM json_lines
  WHERE NOT coalesce(json_valid(line), false)
     OR coalesce(json_type(TRY_CAST(line AS JSON)), '') <> 'OBJECT'
     OR regexp_matches(CAST(json(TRY_CAST(line AS JSON)) AS VARCHAR), '[:,\[]-?(NaN|Infinity)[,\]\}]')
  UNION ALL
  SELECT src_file, line_no, 'missing_key', root_id FROM roots
  WHERE root_id IS NULL
     OR (coalesce(posts_type, 'NULL') <> 'NULL' AND coalesce(data_type, '') <> 'ARRAY')
  UNION ALL
  SELECT src_file, line_no, reason, h_id FROM node_checks WHERE reason IS NOT NULL
),
placeholders AS (
  SELECT src_file, line_no, landed_at, 0 AS ord, root_id AS post_id, NULL::VARCHAR AS comment_id,
         NULL::VARCHAR AS raw_time, TIMESTAMP '1970-01-16 00:51:52' AS created_time,
         0 AS like_count, 0 AS comment_count
  FROM roots WHERE root_id IS NOT NULL AND coalesce(posts_type, 'NULL') = 'NULL'
),
info_rows AS (
  SELECT src_file, line_no, landed_at, ord, post_id, comment_id, raw_time, created_time, like_count, comment_count
  FROM flat_nodes
  UNION ALL
  SELECT * FROM placeholders
),
comment_info AS (
  SELECT post_id, comment_id, created_time, like_count, comment_count FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, raw_time, like_count, comment_count
                                 ORDER BY src_file, line_no, ord) AS rn
    FROM info_rows) WHERE rn = 1
),
text_rows AS (
  SELECT CASE WHEN h_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE h_id END AS h_id,
         CASE WHEN message IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                               '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE message END AS message,
         landed_at
  FROM comment_texts WHERE suffix(src_file, '.csv')
),
comment_text AS (SELECT h_id, message FROM text_rows),
meta_rows AS (
  SELECT src_file, row_no, landed_at, type, post_h_id, page_h_id, name_h_id,
    coalesce(
      CASE WHEN regexp_matches(created_time,
                '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$')
           THEN try_strptime(substr(created_time, 1, 10) || ' ' || substr(created_time, 12, 8), '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_matches(created_time, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$')
           THEN try_strptime(created_time, '%m/%d/%Y %H:%M') END) AS created_time
  FROM post_records WHERE suffix(src_file, '.parquet')
),
post_meta AS (
  SELECT CAST(created_time AS TIMESTAMP) AS created_time, type, post_h_id, page_h_id, name_h_id
  FROM meta_rows WHERE type IS NULL OR length(type) <= 5
),
tree AS (
  SELECT post_id, comment_id, parent_id, depth, created_time, like_count, comment_count FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, comment_id
                                 ORDER BY like_count DESC, comment_count DESC, src_file, line_no, ord) AS rn
    FROM flat_nodes WHERE comment_id IS NOT NULL) WHERE rn = 1
),
posts AS (
  SELECT post_id, created_time, like_count, comment_count FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id
                                 ORDER BY like_count DESC, comment_count DESC, src_file, line_no, ord) AS rn
    FROM flat_nodes WHERE comment_id IS NULL) WHERE rn = 1
),
meta AS (
  SELECT post_h_id, created_time, type, page_h_id, name_h_id FROM (
    SELECT *, row_number() OVER (PARTITION BY post_h_id
                                 ORDER BY created_time ASC NULLS LAST, type ASC NULLS LAST,
                                          page_h_id ASC NULLS LAST, name_h_id ASC NULLS LAST) AS rn
    FROM post_meta WHERE post_h_id IS NOT NULL) WHERE rn = 1
),
texts AS (
  SELECT h_id, min(message) AS message FROM comment_text WHERE h_id IS NOT NULL GROUP BY h_id
)
