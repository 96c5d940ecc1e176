"""Reference SQL (DuckDB dialect) for the export, import and raw-file jobs."""

_TS = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"
_INT = "^[+-]?[0-9]+$"


def _fields(table: str) -> str:
    return f"""
  SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), chr(1)) AS f,
         regexp_replace(line, '\\r$', '') AS l
  FROM {table}"""


def _is_null(expr: str, tokens: list[str]) -> str:
    return "(" + " OR ".join(f"{expr} = '{t}'" for t in tokens) + ")"


def _reason(tokens: list[str], check_datetime: bool = True) -> str:
    bad_id = f"NOT (regexp_matches(f[1], '{_INT}') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)"
    bad_dt = (f"NOT ({_is_null('f[12]', tokens)} OR "
              f"(regexp_matches(f[12], '{_TS}') AND TRY_CAST(f[12] AS TIMESTAMP) IS NOT NULL))")
    out = f"CASE WHEN len(f) <> 12 THEN 'field_count' WHEN {bad_id} THEN 'bad_id' "
    if check_datetime:
        out += f"WHEN {bad_dt} THEN 'bad_datetime' "
    return out + "END"


def _value(i: int, tokens: list[str]) -> str:
    return f"CASE WHEN {_is_null(f'f[{i}]', tokens)} THEN NULL ELSE f[{i}] END"


def _parsed(table: str, tokens: list[str], check_datetime: bool = True) -> str:
    return f"""
  SELECT *, {_reason(tokens, check_datetime)} AS reason FROM ({_fields(table)})
  WHERE l <> '' AND NOT starts_with(l, 'id' || chr(9))"""


READ_DELIMITED_EXPORT_SQL = f"""
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS id,
       {", ".join(f"{_value(i + 2, ['null'])} AS nam{i + 1}" for i in range(10))},
       CAST({_value(12, ['null'])} AS TIMESTAMP) AS datetime
FROM ({_parsed('lines_src', ['null'])}) WHERE reason IS NULL
"""

QUARANTINED_EXPORT_LINES_SQL = f"""
SELECT 1 AS side, file_name, line_no, reason FROM ({_parsed('lines_src', ['null', '\\N'])}) WHERE reason IS NOT NULL
UNION ALL
SELECT 2 AS side, file_name, line_no, reason FROM ({_parsed('lines_dst', ['null', '\\N'])}) WHERE reason IS NOT NULL
"""

_TEXT_COLS = [f"nam{i}" for i in range(1, 11)] + ["datetime"]


def _text_records(table: str) -> str:
    toks = ["null", "\\N"]
    return f"""
  SELECT CAST(f[1] AS BIGINT) AS id, {", ".join(f"{_value(i + 2, toks)} AS {c}" for i, c in enumerate(_TEXT_COLS))}
  FROM ({_parsed(table, toks, check_datetime=False)}) WHERE reason IS NULL"""


_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in _TEXT_COLS)
_SAME = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _TEXT_COLS)

COMPARE_KEYED_FILES_SQL = f"""
WITH stacked AS (
  SELECT 1 AS side, * FROM ({_text_records('lines_src')}) UNION ALL SELECT 2 AS side, * FROM ({_text_records('lines_dst')})
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY side, id ORDER BY {_ORDER}) AS rn, count(*) OVER (PARTITION BY side, id) AS n
  FROM stacked
), a AS (SELECT * FROM ranked WHERE side = 1 AND rn = 1), b AS (SELECT * FROM ranked WHERE side = 2 AND rn = 1)
SELECT coalesce(a.id, b.id) AS id,
       CASE WHEN a.id IS NULL THEN 'dest_only' WHEN b.id IS NULL THEN 'source_only' ELSE 'changed' END AS status,
       CAST(coalesce(a.n, 0) AS BIGINT) AS src_n, CAST(coalesce(b.n, 0) AS BIGINT) AS dst_n
FROM a FULL JOIN b ON a.id = b.id
WHERE NOT (a.id IS NOT NULL AND b.id IS NOT NULL AND {_SAME})
"""

_SRC_COLS = ["id"] + [f"nam{i}" for i in range(1, 11)] + ["datetime"]

EXPORT_DELIMITED_SQL = "SELECT " + ", ".join(
    c if c in ("id", "datetime") else f"CASE WHEN {c} = '\\N' THEN NULL ELSE {c} END AS {c}" for c in _SRC_COLS
) + " FROM replica_src"

EXPORT_ROUND_TRIP_CHECK_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE """ + " OR ".join(
    f"{c} = '\\N'" for c in _SRC_COLS if c not in ("id", "datetime")) + """) AS BIGINT) AS differing_keys
FROM replica_src
"""

IMPORT_SOURCE_TABLE_SQL = "SELECT * FROM replica_src"

IMPORT_SOURCE_QUERY_SQL = """
SELECT * FROM replica_src WHERE nam1 = 'BR-0001'
  AND datetime >= TIMESTAMP '2026-01-01 00:00:00' AND datetime < TIMESTAMP '2026-07-01 00:00:00'
"""

READ_REPLICA_SQL = "SELECT * FROM replica_dst"
