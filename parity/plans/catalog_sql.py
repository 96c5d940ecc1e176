"""Reference SQL (DuckDB dialect) for the schema gate and audit-history reports."""

_DESCRIBED = """
WITH described AS (
  SELECT instance_name, schema_name, table_name, side, position, column_name,
         coalesce(CASE WHEN side = 1 THEN column_key = 'PRI' ELSE column_key = 'primary key' END, false) AS is_key
  FROM column_catalog
)
"""

DESCRIBE_COLUMNS_SQL = _DESCRIBED + "SELECT * FROM described"

KEY_MASK_PER_TABLE_SQL = _DESCRIBED + """
SELECT instance_name, schema_name, table_name, side,
       string_agg(CASE WHEN is_key THEN '1' ELSE '0' END, '' ORDER BY position) AS key_mask,
       coalesce(list(column_name ORDER BY position) FILTER (WHERE is_key), []::VARCHAR[]) AS key_columns,
       CAST(count(*) AS INTEGER) AS n_columns
FROM described GROUP BY ALL
"""

COMPARE_SCHEMAS_SQL = _DESCRIBED + """
, lists AS (
  SELECT instance_name, schema_name, table_name, side,
         list(column_name ORDER BY position) AS names, list(is_key ORDER BY position) AS keys
  FROM described GROUP BY ALL
), s AS (SELECT * FROM lists WHERE side = 1), d AS (SELECT * FROM lists WHERE side = 2)
SELECT s.instance_name, s.schema_name, s.table_name,
       coalesce(d.names IS NOT NULL AND s.names = d.names AND s.keys = d.keys, false) AS schema_ok,
       CASE WHEN coalesce(d.names IS NOT NULL AND s.names = d.names AND s.keys = d.keys, false) THEN NULL
            ELSE array_to_string(s.names, chr(1)) || chr(13) || chr(10) || coalesce(array_to_string(d.names, chr(1)), '')
       END AS comment
FROM s LEFT JOIN d USING (instance_name, schema_name, table_name)
"""

SCHEMA_DRIFT_DETAIL_SQL = _DESCRIBED + """
, s AS (SELECT * FROM described WHERE side = 1), d AS (SELECT * FROM described WHERE side = 2),
both_sides AS (SELECT DISTINCT instance_name, schema_name, table_name FROM s
               INTERSECT SELECT DISTINCT instance_name, schema_name, table_name FROM d),
pairs AS (
  SELECT coalesce(s.instance_name, d.instance_name) AS instance_name, coalesce(s.schema_name, d.schema_name) AS schema_name,
         coalesce(s.table_name, d.table_name) AS table_name, coalesce(s.position, d.position) AS position,
         s.column_name AS source_name, d.column_name AS copy_name, s.is_key AS s_key, d.is_key AS d_key
  FROM s FULL JOIN d ON s.instance_name = d.instance_name AND s.schema_name = d.schema_name
                    AND s.table_name = d.table_name AND s.position = d.position
)
SELECT p.instance_name, p.schema_name, p.table_name, p.position, source_name, copy_name,
       CASE WHEN copy_name IS NULL THEN 'missing_in_copy' WHEN source_name IS NULL THEN 'extra_in_copy'
            WHEN source_name <> copy_name AND lower(source_name) = lower(copy_name) THEN 'case_only'
            WHEN source_name = copy_name THEN 'key_flag' ELSE 'name' END AS kind
FROM pairs p JOIN both_sides b USING (instance_name, schema_name, table_name)
WHERE source_name IS NULL OR copy_name IS NULL OR source_name <> copy_name OR s_key <> d_key
"""

LATEST_AUDIT_PER_TABLE_SQL = """
SELECT instance_name, schema_name, table_name, id, compare_type, compare_result, compare_start_time FROM (
  SELECT *, row_number() OVER (PARTITION BY instance_name, schema_name, table_name
                               ORDER BY compare_start_time DESC, id DESC) AS rn FROM verify_data) WHERE rn = 1
"""

AUDIT_RESULT_HISTORY_SQL = """
SELECT instance_name, schema_name, table_name, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE compare_type = 1) AS BIGINT) AS full_runs,
       CAST(count(*) FILTER (WHERE compare_type = 2) AS BIGINT) AS sample_runs,
       CAST(count(*) FILTER (WHERE compare_type = 3) AS BIGINT) AS count_runs,
       CAST(count(*) FILTER (WHERE compare_result = 0) AS BIGINT) AS equal_runs,
       CAST(count(*) FILTER (WHERE compare_result = 1) AS BIGINT) AS different_runs,
       CAST(count(*) FILTER (WHERE compare_result = 2) AS BIGINT) AS schema_failures,
       min(compare_start_time) AS first_start, max(compare_start_time) AS last_start
FROM verify_data GROUP BY ALL
"""

TABLES_NEVER_VERIFIED_SQL = """
WITH t AS (
  SELECT instance_name, schema_name, table_name, bool_or(side = 2) AS has_copy
  FROM column_catalog GROUP BY ALL HAVING bool_or(side = 1)
)
SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM verify_data v WHERE v.instance_name = t.instance_name AND v.schema_name = t.schema_name
                                AND v.table_name = t.table_name)
"""

SCHEMA_FAILURE_COMMENTS_SQL = """
WITH p AS (
  SELECT id,
         CASE WHEN strpos(comment, chr(13) || chr(10)) > 0
              THEN comment[1:strpos(comment, chr(13) || chr(10)) - 1] ELSE comment END AS a,
         CASE WHEN strpos(comment, chr(13) || chr(10)) > 0
              THEN comment[strpos(comment, chr(13) || chr(10)) + 2:] ELSE NULL END AS b
  FROM verify_data WHERE compare_result = 2 AND comment IS NOT NULL
), l AS (
  SELECT id, CASE WHEN a IS NULL OR a = '' THEN []::VARCHAR[] ELSE string_split(a, chr(1)) END AS source_columns,
         CASE WHEN b IS NULL OR b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(1)) END AS copy_columns
  FROM p
)
SELECT id, source_columns, copy_columns, source_columns = copy_columns AS same_names FROM l
"""

AUDIT_RUN_DURATIONS_SQL = """
SELECT instance_name, schema_name, table_name,
       CAST(count(*) FILTER (WHERE compare_end_time IS NOT NULL) AS BIGINT) AS timed_runs,
       CAST(sum(date_diff('second', compare_start_time, compare_end_time))
            FILTER (WHERE compare_end_time >= compare_start_time) AS BIGINT) AS total_seconds,
       CAST(max(date_diff('second', compare_start_time, compare_end_time))
            FILTER (WHERE compare_end_time >= compare_start_time) AS BIGINT) AS max_seconds,
       CAST(count(*) FILTER (WHERE compare_end_time < compare_start_time) AS BIGINT) AS bad_intervals
FROM verify_data GROUP BY ALL
"""

AUDIT_INCONSISTENCIES_SQL = """
SELECT id, 'result_zero_with_diff' AS issue FROM verify_data
 WHERE compare_type = 1 AND compare_result = 0
   AND (match_record_count < source_record_count OR match_record_count < dest_record_count)
UNION ALL SELECT id, 'zero_counts' FROM verify_data
 WHERE compare_type = 1 AND source_record_count = 0 AND dest_record_count = 0 AND match_record_count = 0
UNION ALL SELECT id, 'nan_fraction' FROM verify_data WHERE isnan(source_match_fraction) OR isnan(dest_match_fraction)
UNION ALL SELECT id, 'dest_fraction' FROM verify_data
 WHERE compare_type = 1 AND dest_record_count > 0
   AND abs(dest_match_fraction - match_record_count::DOUBLE / dest_record_count) > 0.00005
UNION ALL SELECT id, 'count_cap' FROM verify_data
 WHERE source_record_count = 2147483647 OR dest_record_count = 2147483647 OR match_record_count = 2147483647
UNION ALL SELECT id, 'end_before_start' FROM verify_data WHERE compare_end_time < compare_start_time
UNION ALL SELECT id, 'missing_report' FROM verify_data
 WHERE compare_type = 1 AND (match_record_count < source_record_count OR match_record_count < dest_record_count)
   AND diff_file_path IS NULL
"""

AUDIT_CORRECTED_SQL = """
WITH r AS (
  SELECT id, source_record_count AS s, dest_record_count AS d, match_record_count AS m,
         s = 0 AND d = 0 AND m = 0 AS failed,
         CASE WHEN m = s AND m = d THEN 0 ELSE 1 END AS res
  FROM verify_data WHERE compare_type = 1 AND compare_result <> 2
)
SELECT id, CASE WHEN failed THEN 'failed' ELSE 'ok' END AS status,
       CAST(CASE WHEN failed THEN NULL ELSE res END AS INTEGER) AS compare_result,
       CASE WHEN failed THEN NULL WHEN res = 0 THEN 1.0 WHEN s = 0 THEN NULL ELSE m::DOUBLE / s END
         AS source_match_fraction,
       CASE WHEN failed THEN NULL WHEN res = 0 THEN 1.0 WHEN d = 0 THEN NULL ELSE m::DOUBLE / d END
         AS dest_match_fraction
FROM r
"""

STALE_VERIFICATIONS_SQL = """
WITH t AS (SELECT DISTINCT instance_name, schema_name, table_name FROM column_catalog WHERE side = 1),
ok AS (SELECT instance_name, schema_name, table_name, max(compare_start_time) AS last_ok_start
       FROM verify_data WHERE compare_result = 0 AND compare_type IN (1, 3) GROUP BY ALL)
SELECT t.instance_name, t.schema_name, t.table_name, ok.last_ok_start
FROM t LEFT JOIN ok USING (instance_name, schema_name, table_name)
WHERE ok.last_ok_start IS NULL OR ok.last_ok_start < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 180 DAY
"""

AUDIT_RUNS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', compare_start_time) AS DATE) AS month, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE compare_type = 1) AS BIGINT) AS full_runs,
       CAST(count(*) FILTER (WHERE compare_type = 2) AS BIGINT) AS sample_runs,
       CAST(count(*) FILTER (WHERE compare_type = 3) AS BIGINT) AS count_runs,
       CAST(count(*) FILTER (WHERE compare_result = 0) AS BIGINT) AS equal_runs,
       CAST(count(*) FILTER (WHERE compare_result = 1) AS BIGINT) AS different_runs,
       CAST(count(*) FILTER (WHERE compare_result = 2) AS BIGINT) AS schema_failures,
       CAST(count(DISTINCT (instance_name, schema_name, table_name)) AS BIGINT) AS tables
FROM verify_data GROUP BY 1
"""
