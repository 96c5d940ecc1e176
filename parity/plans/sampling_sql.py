"""Reference SQL (DuckDB dialect) for the sample register jobs.

The fixed clock of the workspace jobs is 2027-01-01 00:00:00 and the seed 42.
"""

from parity.plans.keyed_sql import _PAIRS, _V

_KEYS = """
WITH sample_keys AS (
  SELECT DISTINCT CAST(trim(table_key_value, ' ') AS BIGINT) AS id FROM sample_check
  WHERE instance_name = '198.51.100.23' AND schema_name = 'core' AND table_name = 'acct_replica'
    AND table_key_desc = 'id' AND regexp_matches(trim(table_key_value, ' '), '^[+-]?[0-9]+$')
    AND TRY_CAST(trim(table_key_value, ' ') AS BIGINT) IS NOT NULL
)
"""

LOAD_SAMPLE_KEYS_SQL = _KEYS + "SELECT id FROM sample_keys"

FILTER_BY_KEY_LISTS_SQL = _KEYS + "SELECT d.* FROM replica_dst d WHERE d.id IN (SELECT id FROM sample_keys)"

DRAW_SAMPLE_SQL = """
SELECT id FROM (SELECT id FROM replica_src UNION SELECT id FROM replica_dst) WHERE id IS NOT NULL
ORDER BY md5('42:' || CAST(id AS VARCHAR)), id LIMIT 500
"""


def _esc(expr: str) -> str:
    out = expr
    for a, b in [("'\\'", "'\\\\'"), ("';'", "'\\;'"), ("chr(1)", "'\\1'"), ("chr(9)", "'\\t'"),
                 ("chr(13)", "'\\r'"), ("chr(10)", "'\\n'")]:
        out = f"replace({out}, {a}, {b})"
    return f"coalesce({out}, '\\N')"


def _row(prefix: str) -> str:
    vals = ["CAST(key_id AS VARCHAR)"] + [
        f"strftime({prefix}{c}, '%Y-%m-%d %H:%M:%S.%f')" if c == "datetime" else f"{prefix}{c}" for c in _V]
    return " || chr(1) || ".join(_esc(v) for v in vals)


_VERDICTS = _PAIRS.rstrip() + ", " + _KEYS.strip()[len("WITH"):] + f"""
, verdicts AS (
  SELECT key_id AS id,
         CAST(CASE status WHEN 'match' THEN 0 WHEN 'changed' THEN 1 WHEN 'source_only' THEN 2 ELSE 3 END AS INTEGER)
           AS check_result,
         CASE status
           WHEN 'match' THEN ' matched' || chr(10) || ' record:' || {_row('s_')}
           WHEN 'changed' THEN ' not matched' || chr(10) || ' mysql:' || {_row('s_')} || chr(10) || ' hive:' || {_row('d_')}
           WHEN 'source_only' THEN ' not found in hive' || chr(10) || ' mysql:' || {_row('s_')}
           ELSE ' not found in mysql' || chr(10) || ' hive:' || {_row('d_')} END AS check_result_comment,
         TIMESTAMP '2027-01-01 00:00:00' AS check_time
  FROM pairs WHERE key_id IN (SELECT id FROM sample_keys)
)
"""

CHECK_SAMPLE_SQL = _VERDICTS + "SELECT * FROM verdicts"

APPLY_SAMPLE_RESULTS_SQL = _VERDICTS + """
SELECT s.instance_name, s.schema_name, s.table_name, s.table_key_value, s.table_key_desc, s.insert_time,
       CASE WHEN v.id IS NOT NULL THEN v.check_result ELSE s.check_result END AS check_result,
       CASE WHEN v.id IS NOT NULL THEN v.check_result_comment ELSE s.check_result_comment END AS check_result_comment,
       CASE WHEN v.id IS NOT NULL THEN v.check_time ELSE s.check_time END AS check_time
FROM sample_check s LEFT JOIN verdicts v
  ON s.instance_name = '198.51.100.23' AND s.schema_name = 'core' AND s.table_name = 'acct_replica'
 AND trim(s.table_key_value, ' ') = CAST(v.id AS VARCHAR)
"""

REGISTER_SAMPLE_SQL = f"""
SELECT * FROM sample_check
UNION ALL
SELECT '198.51.100.23', 'core', 'acct_replica', CAST(id AS VARCHAR), 'id', TIMESTAMP '2027-01-01 00:00:00',
       NULL, NULL, NULL
FROM ({DRAW_SAMPLE_SQL})
"""

SAMPLE_VERDICT_SUMMARY_SQL = """
SELECT instance_name, schema_name, table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT table_key_value) AS BIGINT) AS keys,
       CAST(count(*) FILTER (WHERE check_result IS NULL) AS BIGINT) AS pending,
       CAST(count(*) FILTER (WHERE check_result = 0) AS BIGINT) AS n_match,
       CAST(count(*) FILTER (WHERE check_result = 1) AS BIGINT) AS n_changed,
       CAST(count(*) FILTER (WHERE check_result = 2) AS BIGINT) AS n_source_only,
       CAST(count(*) FILTER (WHERE check_result = 3) AS BIGINT) AS n_dest_only,
       max(check_time) AS last_check_time
FROM sample_check GROUP BY ALL
"""

STALE_SAMPLE_KEYS_SQL = """
SELECT instance_name, schema_name, table_name, table_key_value, insert_time,
       CASE WHEN check_result IS NULL THEN 'pending' ELSE 'stale' END AS reason
FROM (SELECT DISTINCT * FROM sample_check)
WHERE check_result IS NULL OR check_time < insert_time
"""

MALFORMED_SAMPLE_KEYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM sample_check),
r AS (
  SELECT *, string_split(table_key_value, chr(9)) AS v, string_split(table_key_desc, chr(9)) AS n FROM d
)
SELECT instance_name, schema_name, table_name, table_key_value, insert_time,
       CASE WHEN strpos(table_key_value, chr(1)) > 0 THEN 'wrong_separator'
            WHEN len(v) <> len(n) THEN 'field_count'
            WHEN len(list_filter(v, lambda x: regexp_matches(x, '^[ \\t\\n\\r\\f\\v]|[ \\t\\n\\r\\f\\v]$'))) > 0
              THEN 'padding'
            WHEN len(list_filter(v, lambda x: x = '')) > 0 THEN 'empty_field' END AS reason
FROM r
WHERE strpos(table_key_value, chr(1)) > 0 OR len(v) <> len(n)
   OR len(list_filter(v, lambda x: regexp_matches(x, '^[ \\t\\n\\r\\f\\v]|[ \\t\\n\\r\\f\\v]$'))) > 0
   OR len(list_filter(v, lambda x: x = '')) > 0
"""

SAMPLE_KEYS_ABSENT_BOTH_SQL = _KEYS + """
SELECT id FROM sample_keys
WHERE id NOT IN (SELECT id FROM replica_src WHERE id IS NOT NULL)
  AND id NOT IN (SELECT id FROM replica_dst WHERE id IS NOT NULL)
"""

SAMPLE_VERDICT_DRIFT_SQL = _VERDICTS + """
, stored AS (
  SELECT id, check_result AS old_result, check_time AS old_check_time FROM (
    SELECT CAST(trim(table_key_value, ' ') AS BIGINT) AS id, check_result, check_time,
           row_number() OVER (PARTITION BY CAST(trim(table_key_value, ' ') AS BIGINT)
                              ORDER BY check_time DESC NULLS LAST, check_result DESC) AS rn
    FROM sample_check
    WHERE instance_name = '198.51.100.23' AND schema_name = 'core' AND table_name = 'acct_replica'
      AND table_key_desc = 'id' AND check_result IS NOT NULL
      AND regexp_matches(trim(table_key_value, ' '), '^[+-]?[0-9]+$')
      AND TRY_CAST(trim(table_key_value, ' ') AS BIGINT) IS NOT NULL) WHERE rn = 1
)
SELECT s.id, s.old_result, v.check_result AS new_result, s.old_check_time
FROM stored s JOIN verdicts v ON s.id = v.id WHERE s.old_result <> v.check_result
"""

