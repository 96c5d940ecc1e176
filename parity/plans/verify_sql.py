"""Reference SQL (DuckDB dialect) for the verification jobs of the workspace table.

The run id of a new run is one more than the largest recorded id; the
fixed run times are 2027-01-01 00:00:00 to 00:05:00.
"""

from parity.plans.catalog_sql import COMPARE_SCHEMAS_SQL
from parity.plans.keyed_sql import _PAIRS, _V
from parity.plans.sampling_sql import APPLY_SAMPLE_RESULTS_SQL, DRAW_SAMPLE_SQL, _esc, _row

_GATE = f"""(SELECT g.schema_ok, g.comment FROM ({COMPARE_SCHEMAS_SQL}) g
  WHERE g.instance_name = '198.51.100.23' AND g.schema_name = 'core' AND g.table_name = 'acct_replica')"""

_GATE_OK = f"(SELECT coalesce(bool_and(schema_ok), false) FROM {_GATE} gate)"

VERIFY_SAMPLE_SQL = f"""
SELECT * FROM ({APPLY_SAMPLE_RESULTS_SQL}) WHERE {_GATE_OK}
UNION ALL
SELECT * FROM sample_check WHERE NOT {_GATE_OK}
"""

_NEXT_ID = "(SELECT coalesce(max(id), 0) + 1 FROM verify_data)"

_FAILURE_ROW = f"""
SELECT CAST({_NEXT_ID} AS BIGINT) AS id, '198.51.100.23' AS instance_name, 'core' AS schema_name,
       'acct_replica' AS table_name, CAST({{mode}} AS INTEGER) AS compare_type, CAST(2 AS INTEGER) AS compare_result,
       CAST(NULL AS BIGINT) AS source_record_count, CAST(NULL AS BIGINT) AS dest_record_count,
       CAST(NULL AS BIGINT) AS match_record_count, CAST(NULL AS DOUBLE) AS source_match_fraction,
       CAST(NULL AS DOUBLE) AS dest_match_fraction, TIMESTAMP '2027-01-01 00:00:00' AS compare_start_time,
       CAST(NULL AS TIMESTAMP) AS compare_end_time, CAST(NULL AS VARCHAR) AS diff_file_path,
       (SELECT min(comment) FROM {_GATE} gate) AS comment
WHERE NOT {_GATE_OK}
"""

VERIFY_COUNT_SQL = _FAILURE_ROW.format(mode=3) + f"""
UNION ALL
SELECT CAST({_NEXT_ID} AS BIGINT), '198.51.100.23', 'core', 'acct_replica', CAST(3 AS INTEGER),
       CAST(CASE WHEN s.n = d.n THEN 0 ELSE 1 END AS INTEGER), s.n, d.n, NULL, NULL, NULL,
       TIMESTAMP '2027-01-01 00:00:00', TIMESTAMP '2027-01-01 00:05:00', NULL, NULL
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM replica_src) s, (SELECT CAST(count(*) AS BIGINT) AS n FROM replica_dst) d
WHERE {_GATE_OK}
"""

WRITE_DIFF_REPORT_SQL = _PAIRS + f"""
SELECT 0 AS section, '0;id;' || {" || chr(1) || ".join("'" + c + "'" for c in ["id"] + _V)} AS line
UNION ALL
SELECT 1, CASE status
    WHEN 'changed' THEN '0;' || {_esc("CAST(key_id AS VARCHAR)")} || ';' || {_row('s_')} || ';' || {_row('d_')}
    WHEN 'source_only' THEN '1;' || {_esc("CAST(key_id AS VARCHAR)")} || ';' || {_row('s_')}
    ELSE '2;' || {_esc("CAST(key_id AS VARCHAR)")} || ';' || {_row('d_')} END
FROM pairs WHERE status <> 'match'
"""

_APPLY_TO_REGISTERED = APPLY_SAMPLE_RESULTS_SQL.replace("sample_check", "registered").strip()
SAMPLE_VERIFY_CYCLE_SQL = f"""
WITH registered AS (
  SELECT * FROM sample_check
  UNION ALL
  SELECT '198.51.100.23', 'core', 'acct_replica', CAST(id AS VARCHAR), 'id', TIMESTAMP '2027-01-01 00:00:00',
         NULL, NULL, NULL
  FROM ({DRAW_SAMPLE_SQL})
), {_APPLY_TO_REGISTERED[len("WITH"):]}
"""
SAMPLE_VERIFY_CYCLE_SQL = f"""
WITH cycle AS ({SAMPLE_VERIFY_CYCLE_SQL}),
registered AS (
  SELECT * FROM sample_check
  UNION ALL
  SELECT '198.51.100.23', 'core', 'acct_replica', CAST(id AS VARCHAR), 'id', TIMESTAMP '2027-01-01 00:00:00',
         NULL, NULL, NULL
  FROM ({DRAW_SAMPLE_SQL})
)
SELECT * FROM cycle WHERE {_GATE_OK}
UNION ALL
SELECT * FROM registered WHERE NOT {_GATE_OK}
"""
