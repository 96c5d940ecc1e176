"""Writing verification results back to a database over JDBC.

Spark writes rows in parallel, one connection per task, in batches.  It
cannot update rows, so register updates go through a staging table and one
set-based statement that the database runs itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_WRITE_OPTIONS = {"batchsize": "10000", "isolationLevel": "READ_COMMITTED"}


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to ``table`` in parallel batches (audit records, new register rows)."""
    df.write.jdbc(url, table, mode="append", properties={**DEFAULT_WRITE_OPTIONS, **(properties or {})})


def update_verdicts_sql(register_table: str, staging_table: str) -> str:
    """MySQL statement that copies staged verdicts onto matching register rows only.

    Rows match on the table identity and the key text stripped of
    surrounding spaces; unmatched staged verdicts add no rows.
    """
    return (
        f"UPDATE {register_table} r JOIN {staging_table} v "
        "ON r.instance_name = v.instance_name AND r.schema_name = v.schema_name "
        "AND r.table_name = v.table_name AND TRIM(r.table_key_value) = v.key_text "
        "SET r.check_result = v.check_result, "
        "r.check_result_comment = v.check_result_comment, r.check_time = v.check_time")


def update_register(spark: SparkSession, verdicts: DataFrame, url: str, register_table: str, staging_table: str,
                    properties: dict[str, str] | None = None) -> int:
    """Stage verdicts (``instance_name, schema_name, table_name, key_text, check_*``) and apply them.

    The verdict rows are written in parallel; only the single update
    statement is sent from the driver.  Returns the number of updated rows.
    """
    props = {**DEFAULT_WRITE_OPTIONS, **(properties or {})}
    verdicts.write.jdbc(url, staging_table, mode="overwrite", properties=props)
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        return int(stmt.executeUpdate(update_verdicts_sql(register_table, staging_table)))
    finally:
        conn.close()
