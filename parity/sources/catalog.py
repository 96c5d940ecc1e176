"""Column catalogs: ordered column lists of both systems with key discovery.

A catalog row names a table (instance, schema, table), a side (1 source,
2 copy), a 1-based position, a column name and the side's key marker.
The source database marks primary-key columns ``PRI``; the warehouse has no
key concept, so its column comment must read exactly ``primary key``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

SOURCE_KEY_MARKER = "PRI"
COPY_KEY_MARKER = "primary key"
TABLE_COLUMNS = ["instance_name", "schema_name", "table_name"]


def key_flag() -> Column:
    """Whether a catalog row marks a key column, by the rule of its side."""
    marker = F.when(F.col("side") == 1, F.lit(SOURCE_KEY_MARKER)).otherwise(F.lit(COPY_KEY_MARKER))
    return F.coalesce(F.col("column_key") == marker, F.lit(False))


def describe_columns(catalog: DataFrame) -> DataFrame:
    """Every catalog row with ``is_key`` discovered from its side's key marker."""
    return catalog.select(*TABLE_COLUMNS, F.col("side").cast("int"), F.col("position").cast("int"),
                          "column_name", key_flag().alias("is_key"))


def catalog_from_schema(spark: SparkSession, df_schema: T.StructType, instance: str, schema: str,
                        table: str, side: int, keys: list[str]) -> DataFrame:
    """Catalog rows for a DataFrame schema, marking ``keys`` the way ``side`` does.

    Lets a table known only as a DataFrame (a parquet folder, a metastore
    table) pass through the same schema gate as catalogued tables.  Column
    comments stored in field metadata are used as the copy's markers.
    """
    rows = []
    for pos, field in enumerate(df_schema.fields, start=1):
        if side == 1:
            marker = SOURCE_KEY_MARKER if field.name in keys else ""
        else:
            marker = COPY_KEY_MARKER if field.name in keys else field.metadata.get("comment")
        rows.append((instance, schema, table, side, pos, field.name, marker, field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "instance_name string, schema_name string, table_name string, side int, position int, "
              "column_name string, column_key string, data_type string")


def catalog_from_metastore(spark: SparkSession, table_name: str, instance: str, schema: str, table: str,
                           side: int = 2) -> DataFrame:
    """Catalog rows of a metastore table or view, its column comments as key markers.

    Columns are listed by the session catalog in table order; a comment of
    exactly ``primary key`` marks a key column of the copy.
    """
    cols = spark.catalog.listColumns(table_name)
    rows = [(instance, schema, table, side, pos, c.name, c.description, c.dataType)
            for pos, c in enumerate(cols, start=1)]
    return spark.createDataFrame(
        rows, "instance_name string, schema_name string, table_name string, side int, position int, "
              "column_name string, column_key string, data_type string")


def read_information_schema(spark: SparkSession, url: str, properties: dict[str, str],
                            instance: str) -> DataFrame:
    """Source-side catalog rows from a database's ``information_schema.columns``.

    The query runs in the database (through JDBC) and returns positions,
    names and ``COLUMN_KEY`` markers for every table it can see.
    """
    query = ("(SELECT table_schema, table_name, ordinal_position, column_name, column_key, column_type "
             "FROM information_schema.columns) q")
    df = spark.read.jdbc(url, query, properties=properties)
    return df.select(F.lit(instance).alias("instance_name"), F.col("table_schema").alias("schema_name"),
                     "table_name", F.lit(1).alias("side"), F.col("ordinal_position").cast("int").alias("position"),
                     "column_name", "column_key", F.col("column_type").alias("data_type"))


def catalog_from_jdbc_metadata(spark: SparkSession, url: str, properties: dict[str, str], instance: str,
                               schema: str, table: str) -> DataFrame:
    """Source-side catalog rows from JDBC database metadata, for databases without an information schema.

    Column order comes from ``getColumns`` and key membership from
    ``getPrimaryKeys``; only this metadata (one row per column) passes
    through the driver.
    """
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        meta = conn.getMetaData()
        keys = set()
        rs = meta.getPrimaryKeys(None, schema, table)
        while rs.next():
            keys.add(rs.getString("COLUMN_NAME"))
        rows = []
        rs = meta.getColumns(None, schema, table, "%")
        while rs.next():
            name = rs.getString("COLUMN_NAME")
            rows.append((instance, schema, table, 1, int(rs.getInt("ORDINAL_POSITION")), name,
                         SOURCE_KEY_MARKER if name in keys else "", rs.getString("TYPE_NAME")))
    finally:
        conn.close()
    return spark.createDataFrame(
        rows, "instance_name string, schema_name string, table_name string, side int, position int, "
              "column_name string, column_key string, data_type string")
