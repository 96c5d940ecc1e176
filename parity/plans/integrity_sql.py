"""Reference SQL (DuckDB dialect) for the fingerprint and repair jobs."""

from parity.plans.keyed_sql import _PAIRS, _V

TABLE_FINGERPRINT_COMPARE_SQL = f"""
WITH s AS (SELECT {", ".join(["id"] + _V)}, count(*) AS n FROM replica_src GROUP BY ALL),
     d AS (SELECT {", ".join(["id"] + _V)}, count(*) AS n FROM replica_dst GROUP BY ALL)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM replica_src) AS src_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM replica_dst) AS dst_rows,
       NOT EXISTS (SELECT * FROM s FULL JOIN d ON {" AND ".join(f"s.{c} IS NOT DISTINCT FROM d.{c}" for c in ["id"] + _V)}
                                  AND s.n = d.n
                   WHERE s.n IS NULL OR d.n IS NULL) AS same_rows
"""

BISECT_DIFF_RANGES_SQL = _PAIRS + "SELECT key_id AS id, status FROM pairs WHERE status <> 'match'"

REPAIR_CHANGESET_SQL = _PAIRS + f"""
SELECT action, key_id AS id, {", ".join(f"CASE WHEN action <> 'delete' THEN s_{c} END AS {c}" for c in _V)}
FROM (SELECT *, CASE WHEN status = 'source_only' THEN 'insert' WHEN status = 'dest_only' THEN 'delete'
                     WHEN status = 'changed' THEN 'update' WHEN status = 'match' AND b_n <> 1 THEN 'update' END AS action
      FROM pairs)
WHERE action IS NOT NULL
"""

MERGE_REPAIR_INTO_COPY_SQL = "SELECT * FROM replica_src"
