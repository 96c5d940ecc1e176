"""Read named tables from a folder of parquet tables or from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder that holds ``<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(folder, name))


def replica_name(prefix: str, instance: str, schema: str, table: str) -> str:
    """Name under which the warehouse keeps the copy of a source table.

    ``<prefix>__<instance with dots as _>__<schema>__<table>``.
    """
    return f"{prefix}__{instance.replace('.', '_')}__{schema}__{table}"


def read_replica(spark: SparkSession, instance: str, schema: str, table: str,
                 prefix: str, base_path: str | None = None) -> DataFrame:
    """Scan the warehouse copy of a source table, found by its derived name.

    With ``base_path`` the copy is read as parquet files under
    ``<base_path>/<name>``; otherwise the name is resolved by the catalog
    (a metastore table or a registered view).  Every stored row is returned.
    """
    name = replica_name(prefix, instance, schema, table)
    if base_path is not None:
        return spark.read.parquet(f"{base_path.rstrip('/')}/{name}")
    return spark.table(name)
