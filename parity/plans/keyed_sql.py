"""Reference SQL (DuckDB dialect) stating what the keyed reports return.

Each constant is a self-contained query over tables registered under their
workspace names; tests run it beside the Spark job and compare results.
The kept row of a key is found by ranking, independent of the Spark plan.
"""

_V = ["nam1", "nam2", "nam3", "nam4", "nam5", "nam6", "nam7", "nam8", "nam9", "nam10", "datetime"]
_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in _V)
_SAME = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _V)

# Kept row and row count per side and key; a full join pairs the two sides.
_PAIRS = f"""
WITH stacked AS (
  SELECT 1 AS side, * FROM replica_src UNION ALL SELECT 2 AS side, * FROM replica_dst
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY side, id ORDER BY {_ORDER}) AS rn,
         count(*) OVER (PARTITION BY side, id) AS n
  FROM stacked
), kept AS (SELECT * FROM ranked WHERE rn = 1),
pairs AS (
  SELECT coalesce(a.id, b.id) AS key_id, a.n AS a_n, b.n AS b_n,
         CASE WHEN a.side IS NULL THEN 'dest_only' WHEN b.side IS NULL THEN 'source_only'
              WHEN {_SAME} THEN 'match' ELSE 'changed' END AS status,
         {", ".join(f"a.{c} AS s_{c}" for c in _V)},
         {", ".join(f"b.{c} AS d_{c}" for c in _V)}
  FROM (SELECT * FROM kept WHERE side = 1) a
  FULL JOIN (SELECT * FROM kept WHERE side = 2) b ON a.id IS NOT DISTINCT FROM b.id
)
"""

COMPARE_ROWS_SQL = _PAIRS + """
SELECT key_id AS id, status, CAST(coalesce(a_n, 0) AS BIGINT) AS src_n, CAST(coalesce(b_n, 0) AS BIGINT) AS dst_n
FROM pairs
"""

CHANGED_ROWS_SQL = _PAIRS + f"""
SELECT key_id AS id, {", ".join(f"s_{c} AS src_{c}" for c in _V)}, {", ".join(f"d_{c} AS dst_{c}" for c in _V)}
FROM pairs WHERE status = 'changed'
"""

SOURCE_ONLY_ROWS_SQL = """
SELECT * FROM replica_src s
WHERE NOT EXISTS (SELECT 1 FROM replica_dst d WHERE d.id IS NOT DISTINCT FROM s.id)
"""

DEST_ONLY_ROWS_SQL = """
SELECT * FROM replica_dst d
WHERE NOT EXISTS (SELECT 1 FROM replica_src s WHERE s.id IS NOT DISTINCT FROM d.id)
"""

WITH_KEY_SQL = """
SELECT coalesce(CAST(id AS VARCHAR), '') AS key_text, * FROM replica_dst
"""

COLLAPSE_BY_KEY_SQL = f"""
SELECT id, {", ".join(_V)}, n FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_ORDER}) AS rn,
         CAST(count(*) OVER (PARTITION BY id) AS BIGINT) AS n
  FROM replica_dst) WHERE rn = 1
"""

SUMMARIZE_COMPARE_SQL = _PAIRS + """
SELECT CAST(coalesce(sum(a_n), 0) AS BIGINT) AS source_count, CAST(coalesce(sum(b_n), 0) AS BIGINT) AS dest_count,
       CAST(count(*) FILTER (WHERE status = 'match') AS BIGINT) AS match_count,
       CAST(count(*) FILTER (WHERE status <> 'match') AS BIGINT) AS diff_count
FROM pairs
"""

MATCH_FRACTIONS_SQL = f"""
WITH summary AS ({SUMMARIZE_COMPARE_SQL})
SELECT CASE WHEN diff_count = 0 THEN 1.0 WHEN source_count = 0 THEN NULL
            ELSE match_count::DOUBLE / source_count END AS source_match_fraction,
       CASE WHEN diff_count = 0 THEN 1.0 WHEN dest_count = 0 THEN NULL
            ELSE match_count::DOUBLE / dest_count END AS dest_match_fraction
FROM summary
"""

COMPARE_COUNTS_SQL = """
SELECT s.n AS source_count, d.n AS dest_count, CAST(CASE WHEN s.n = d.n THEN 0 ELSE 1 END AS INTEGER) AS compare_result
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM replica_src) s, (SELECT CAST(count(*) AS BIGINT) AS n FROM replica_dst) d
"""

CHANGED_COLUMNS_PER_KEY_SQL = _PAIRS + f"""
SELECT key_id AS id, cols AS changed_columns, CAST(len(cols) AS INTEGER) AS n_changed FROM (
  SELECT key_id, list_filter([{", ".join(f"CASE WHEN s_{c} IS DISTINCT FROM d_{c} THEN '{c}' END" for c in _V)}],
                             lambda x: x IS NOT NULL) AS cols
  FROM pairs WHERE status = 'changed')
"""


def _text(prefix: str, c: str) -> str:
    if c == "datetime":
        return f"strftime({prefix}{c}, '%Y-%m-%d %H:%M:%S.%f')"
    return f"{prefix}{c}"


CHANGED_CELL_DETAIL_SQL = _PAIRS + " UNION ALL ".join(
    f"SELECT key_id AS id, '{c}' AS column_name, {_text('s_', c)} AS src_value, {_text('d_', c)} AS dst_value "
    f"FROM pairs WHERE status = 'changed' AND s_{c} IS DISTINCT FROM d_{c}\n" for c in _V)

COLUMN_MISMATCH_COUNTS_SQL = _PAIRS + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 2} AS position, "
    f"CAST(count(*) FILTER (WHERE s_{c} IS DISTINCT FROM d_{c}) AS BIGINT) AS changed_keys, "
    f"CAST(count(*) FILTER (WHERE s_{c} IS DISTINCT FROM d_{c} AND ((s_{c} IS NULL) <> (d_{c} IS NULL))) AS BIGINT) "
    f"AS null_vs_value FROM pairs WHERE status = 'changed'\n" for i, c in enumerate(_V))

_STATUS_COUNTS = """
       CAST(count(*) AS BIGINT) AS keys,
       CAST(count(*) FILTER (WHERE status = 'match') AS BIGINT) AS match,
       CAST(count(*) FILTER (WHERE status = 'changed') AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE status = 'source_only') AS BIGINT) AS source_only,
       CAST(count(*) FILTER (WHERE status = 'dest_only') AS BIGINT) AS dest_only"""

MISMATCH_BY_BRANCH_SQL = _PAIRS + f"""
SELECT branch, {_STATUS_COUNTS}, (count(*) - count(*) FILTER (WHERE status = 'match'))::DOUBLE / count(*) AS diff_share
FROM (SELECT *, CASE WHEN status = 'dest_only' THEN d_nam1 ELSE s_nam1 END AS branch FROM pairs)
GROUP BY branch
"""

MISMATCH_BY_MONTH_SQL = _PAIRS + f"""
SELECT month, {_STATUS_COUNTS}
FROM (SELECT *, CAST(date_trunc('month', CASE WHEN status = 'dest_only' THEN d_datetime ELSE s_datetime END) AS DATE)
             AS month FROM pairs)
GROUP BY month
"""

COUNT_COMPARE_BY_BRANCH_SQL = """
WITH s AS (SELECT nam1 AS branch, count(*) AS n FROM replica_src GROUP BY nam1),
     d AS (SELECT nam1 AS branch, count(*) AS n FROM replica_dst GROUP BY nam1)
SELECT coalesce(s.branch, d.branch) AS branch, CAST(coalesce(s.n, 0) AS BIGINT) AS src_rows,
       CAST(coalesce(d.n, 0) AS BIGINT) AS dst_rows, coalesce(s.n, 0) = coalesce(d.n, 0) AS count_equal
FROM s FULL JOIN d ON s.branch IS NOT DISTINCT FROM d.branch
"""

_VERSIONS = f"""
versions AS (
  SELECT side, id, count(*) AS copies FROM stacked GROUP BY side, id, {", ".join(_V)}
), per_key AS (
  SELECT id, sum(copies) FILTER (WHERE side = 1) AS src_n, sum(copies) FILTER (WHERE side = 2) AS dst_n,
         count(*) FILTER (WHERE side = 1) AS src_versions, count(*) FILTER (WHERE side = 2) AS dst_versions
  FROM versions GROUP BY id
)
"""

DUPLICATE_KEY_REPORT_SQL = _PAIRS + ", " + _VERSIONS + """
SELECT k.id, CAST(coalesce(k.src_n, 0) AS BIGINT) AS src_n, CAST(coalesce(k.dst_n, 0) AS BIGINT) AS dst_n,
       CAST(k.src_versions AS BIGINT) AS src_versions, CAST(k.dst_versions AS BIGINT) AS dst_versions, p.status
FROM per_key k JOIN pairs p ON k.id IS NOT DISTINCT FROM p.key_id
WHERE coalesce(k.src_n, 0) > 1 OR coalesce(k.dst_n, 0) > 1
"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT id, {", ".join(_V)}, CAST(count(*) AS BIGINT) AS copies
FROM replica_dst GROUP BY ALL HAVING count(*) > 1
"""

KEY_QUALITY_REPORT_SQL = f"""
WITH stacked AS (
  SELECT 1 AS side, * FROM replica_src UNION ALL SELECT 2 AS side, * FROM replica_dst
), versions AS (
  SELECT side, id, count(*) AS copies FROM stacked GROUP BY side, id, {", ".join(_V)}
), per_key AS (
  SELECT side, id, sum(copies) AS n, count(*) AS v FROM versions GROUP BY side, id
), per_side AS (
  SELECT side, sum(n) AS row_count, coalesce(sum(n) FILTER (WHERE id IS NULL), 0) AS null_keys,
         count(*) FILTER (WHERE id IS NOT NULL) AS distinct_keys,
         count(*) FILTER (WHERE id IS NOT NULL AND n > 1) AS repeated_keys,
         coalesce(sum(n) FILTER (WHERE id IS NOT NULL AND n > 1), 0) AS rows_in_repeated,
         sum(n) - sum(v) AS exact_repeat_rows
  FROM per_key GROUP BY side
)
SELECT CAST(s.side AS INTEGER) AS side,
       CAST(coalesce(row_count, 0) AS BIGINT) AS row_count, CAST(coalesce(null_keys, 0) AS BIGINT) AS null_keys,
       CAST(coalesce(distinct_keys, 0) AS BIGINT) AS distinct_keys,
       CAST(coalesce(repeated_keys, 0) AS BIGINT) AS repeated_keys,
       CAST(coalesce(rows_in_repeated, 0) AS BIGINT) AS rows_in_repeated,
       CAST(coalesce(exact_repeat_rows, 0) AS BIGINT) AS exact_repeat_rows
FROM (VALUES (1), (2)) s(side) LEFT JOIN per_side p ON s.side = p.side
"""


def _legacy(c: str) -> str:
    if c == "datetime":
        frac = "regexp_replace(strftime(datetime, '%f'), '0+$', '')"
        return (f"coalesce(strftime(datetime, '%Y-%m-%d %H:%M:%S') || '.' || "
                f"CASE WHEN {frac} = '' THEN '0' ELSE {frac} END, '')")
    if c == "id":
        return "coalesce(CAST(id AS VARCHAR), '')"
    return f"coalesce({c}, '')"


_LEGACY_ROW = " || chr(1) || ".join(_legacy(c) for c in ["id"] + _V)

TEXT_MODE_COMPARE_SQL = f"""
WITH stacked AS (
  SELECT 1 AS side, coalesce(CAST(id AS VARCHAR), '') AS key_text, {_LEGACY_ROW} AS t FROM replica_src
  UNION ALL
  SELECT 2 AS side, coalesce(CAST(id AS VARCHAR), '') AS key_text, {_LEGACY_ROW} AS t FROM replica_dst
), per_key AS (
  SELECT key_text, count(*) FILTER (WHERE side = 1) AS src_n, count(*) FILTER (WHERE side = 2) AS dst_n,
         max(t) FILTER (WHERE side = 1) AS s, max(t) FILTER (WHERE side = 2) AS d
  FROM stacked GROUP BY key_text
)
SELECT key_text, CASE WHEN src_n = 0 THEN 'dest_only' WHEN dst_n = 0 THEN 'source_only' ELSE 'changed' END AS status,
       CAST(src_n AS BIGINT) AS src_n, CAST(dst_n AS BIGINT) AS dst_n
FROM per_key WHERE NOT (src_n > 0 AND dst_n > 0 AND s = d)
"""

VERIFY_TIME_WINDOW_SQL = _PAIRS + """
SELECT key_id AS id, status, CAST(coalesce(a_n, 0) AS BIGINT) AS src_n, CAST(coalesce(b_n, 0) AS BIGINT) AS dst_n
FROM pairs
WHERE (s_datetime >= TIMESTAMP '2026-01-01 00:00:00' AND s_datetime < TIMESTAMP '2026-02-01 00:00:00')
   OR (d_datetime >= TIMESTAMP '2026-01-01 00:00:00' AND d_datetime < TIMESTAMP '2026-02-01 00:00:00')
"""

MISMATCH_BY_KEY_RANGE_SQL = _PAIRS + f"""
SELECT range_start, range_start + 999 AS range_end, {_STATUS_COUNTS}
FROM (SELECT *, CAST(floor(key_id / 1000) * 1000 AS BIGINT) AS range_start FROM pairs)
GROUP BY range_start
"""

_PROFILE_COLS = ["id"] + _V
NULL_ENCODING_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {i + 1} AS position, {side} AS side, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE CAST({c} AS VARCHAR) = '') AS BIGINT) AS empty_strings,
       CAST(count(*) FILTER (WHERE CAST({c} AS VARCHAR) IN ('\\N', 'null', 'NULL')) AS BIGINT) AS null_markers
FROM {table}
""" for side, table in ((1, "replica_src"), (2, "replica_dst")) for i, c in enumerate(_PROFILE_COLS))


def _kind(c: str) -> str:
    s, d = f"s_{c}", f"d_{c}"
    if c == "datetime":
        return (f"CASE WHEN date_trunc('second', {s}) = date_trunc('second', {d}) THEN 'lost_fraction' "
                f"WHEN date_diff('microsecond', {s}, {d}) % 3600000000 = 0 THEN 'hour_shift' ELSE 'other' END")
    white = "[\\t\\n\\x0B\\f\\r\\p{Z}]"

    def sq(x: str) -> str:
        return f"regexp_replace(regexp_replace({x}, '^{white}+|{white}+$', '', 'g'), '{white}+', ' ', 'g')"

    return (f"CASE WHEN {s} IS NULL AND {d} = '' THEN 'null_to_empty' "
            f"WHEN {s} = '' AND {d} IS NULL THEN 'empty_to_null' "
            f"WHEN {s} IS NULL AND {d} IN ('\\N', 'null', 'NULL') THEN 'null_to_marker' "
            f"WHEN {d} IN ('\\N', 'null', 'NULL') THEN 'replaced_by_marker' "
            f"WHEN lower({s}) = lower({d}) THEN 'case' "
            f"WHEN {sq(s)} = {sq(d)} THEN 'whitespace' "
            f"WHEN TRY_CAST({s} AS DECIMAL(38,10)) = TRY_CAST({d} AS DECIMAL(38,10)) THEN 'number_format' "
            f"ELSE 'other' END")


CHANGE_KINDS_PER_COLUMN_SQL = _PAIRS + "SELECT column_name, kind, CAST(count(*) AS BIGINT) AS cells FROM (" + \
    " UNION ALL ".join(f"SELECT '{c}' AS column_name, {_kind(c)} AS kind FROM pairs "
                       f"WHERE status = 'changed' AND s_{c} IS DISTINCT FROM d_{c}" for c in _V) + \
    ") GROUP BY column_name, kind"
