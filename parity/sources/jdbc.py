"""Bulk extracts from a source database over JDBC, split in parallel on a key.

Spark opens one connection per partition and pushes each key range (and
any filter query) into the database, so the extract scales with the number
of executors instead of running through a single mapper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_OPTIONS = {
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}


def key_bounds(spark: SparkSession, url: str, table_sql: str, split_column: str,
               properties: dict[str, str]) -> tuple[int | None, int | None]:
    """Smallest and largest split key, computed inside the database (one row back)."""
    query = f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table_sql} b) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def import_table(spark: SparkSession, url: str, table: str, split_column: str, num_partitions: int,
                 properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel key ranges.

    Bounds come from the database; rows outside them (none, for a fresh
    snapshot) still land in the first and last partitions, so nothing is
    lost.  NULL keys are read by the first partition.
    """
    props = {**DEFAULT_OPTIONS, **(properties or {})}
    lo, hi = key_bounds(spark, url, table, split_column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, num_partitions), properties=props)


def import_query(spark: SparkSession, url: str, sql: str, split_column: str, num_partitions: int,
                 properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of ``sql``, evaluated by the database, in parallel key ranges.

    The query is wrapped as a derived table so that Spark can still add
    per-partition range predicates (the plain ``query`` option cannot be
    partitioned).
    """
    return import_table(spark, url, f"({sql}) q", split_column, num_partitions, properties)


def count_rows(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> int:
    """``COUNT(*)`` evaluated by the database; only the count crosses the wire."""
    props = {**DEFAULT_OPTIONS, **(properties or {})}
    return int(spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {table} c) cnt", properties=props).first()["n"])
