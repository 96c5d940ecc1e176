"""Schema gate: do source and copy list the same columns, in order, with the same keys?

Only names, order and key membership count; types never do.  All tables
are checked at once: each table's column list is a small group (one row
per column), gathered with ``collect_list`` and sorted by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from parity.sources.catalog import TABLE_COLUMNS, describe_columns

FIELD_SEP = "\u0001"   # separator between column names in a gate comment
LIST_SEP = "\r\n"      # separator between the source and the copy name lists


def column_lists(catalog: DataFrame) -> DataFrame:
    """Per table and side: ``cols``, its columns (position, name, key flag) in order."""
    described = describe_columns(catalog)
    return described.groupBy(*TABLE_COLUMNS, "side").agg(
        F.array_sort(F.collect_list(F.struct("position", "column_name", "is_key"))).alias("cols"))


def key_mask_per_table(catalog: DataFrame) -> DataFrame:
    """Per table and side: the 0/1 key mask, the key column names and the column count."""
    lists = column_lists(catalog)
    return lists.select(
        *TABLE_COLUMNS, "side",
        F.array_join(F.transform("cols", lambda c: F.when(c["is_key"], "1").otherwise("0")), "").alias("key_mask"),
        F.transform(F.filter("cols", lambda c: c["is_key"]), lambda c: c["column_name"]).alias("key_columns"),
        F.size("cols").cast("int").alias("n_columns"))


def table_gates(catalog: DataFrame) -> DataFrame:
    """Per table with source columns: ``schema_ok``, ``comment``, the source's ``columns``, ``key_columns`` and ``key_positions``."""
    lists = column_lists(catalog)
    src = lists.where(F.col("side") == 1).select(*TABLE_COLUMNS, F.col("cols").alias("s"))
    dst = lists.where(F.col("side") == 2).select(*TABLE_COLUMNS, F.col("cols").alias("d"))
    joined = src.join(dst, TABLE_COLUMNS, "left")
    s_names = F.transform("s", lambda c: c["column_name"])
    d_names = F.coalesce(F.transform("d", lambda c: c["column_name"]), F.array().cast("array<string>"))
    s_keys = F.transform("s", lambda c: c["is_key"])
    d_keys = F.transform("d", lambda c: c["is_key"])
    ok = F.col("d").isNotNull() & (s_names == d_names) & F.coalesce(s_keys == d_keys, F.lit(False))
    comment = F.concat(F.array_join(s_names, FIELD_SEP), F.lit(LIST_SEP), F.array_join(d_names, FIELD_SEP))
    return joined.select(*TABLE_COLUMNS, ok.alias("schema_ok"),
                         F.when(ok, F.lit(None).cast("string")).otherwise(comment).alias("comment"),
                         s_names.alias("columns"),
                         F.transform(F.filter("s", lambda c: c["is_key"]), lambda c: c["column_name"])
                         .alias("key_columns"),
                         F.transform(F.filter("s", lambda c: c["is_key"]), lambda c: c["position"])
                         .alias("key_positions"))


def compare_schemas(catalog: DataFrame) -> DataFrame:
    """One row per table with source columns: ``schema_ok`` and, on failure, the comment.

    The comment holds the source names joined by U+0001, CR LF, then the
    copy's names joined by U+0001 (nothing after CR LF when the copy has none).
    """
    return table_gates(catalog).select(*TABLE_COLUMNS, "schema_ok", "comment")


def schema_drift_detail(catalog: DataFrame) -> DataFrame:
    """Per table with both sides, each position whose name or key flag differs, and how."""
    described = describe_columns(catalog)
    src = described.where(F.col("side") == 1).select(
        *TABLE_COLUMNS, "position", F.col("column_name").alias("source_name"), F.col("is_key").alias("s_key"))
    dst = described.where(F.col("side") == 2).select(
        *TABLE_COLUMNS, "position", F.col("column_name").alias("copy_name"), F.col("is_key").alias("d_key"))
    both_sides = (src.select(*TABLE_COLUMNS).distinct()
                  .join(dst.select(*TABLE_COLUMNS).distinct(), TABLE_COLUMNS, "inner"))
    pairs = src.join(dst, TABLE_COLUMNS + ["position"], "full").join(both_sides, TABLE_COLUMNS, "left_semi")
    kind = (F.when(F.col("copy_name").isNull(), "missing_in_copy")
            .when(F.col("source_name").isNull(), "extra_in_copy")
            .when((F.col("source_name") != F.col("copy_name"))
                  & (F.lower("source_name") == F.lower("copy_name")), "case_only")
            .when(F.col("source_name") == F.col("copy_name"), "key_flag")
            .otherwise("name"))
    differs = (F.col("source_name").isNull() | F.col("copy_name").isNull()
               | (F.col("source_name") != F.col("copy_name")) | (F.col("s_key") != F.col("d_key")))
    return pairs.where(differs).select(*TABLE_COLUMNS, "position", "source_name", "copy_name", kind.alias("kind"))


def gate_with_keys(catalog: DataFrame, instance: str, schema: str, table: str) -> tuple[bool, str | None, list[str]]:
    """Schema gate and source key columns of one table, from one small collected row.

    A table without source columns fails with a NULL comment and no keys.
    """
    one = catalog.where((F.col("instance_name") == instance) & (F.col("schema_name") == schema)
                        & (F.col("table_name") == table))
    row = table_gates(one).first()
    if row is None:
        return False, None, []
    return bool(row["schema_ok"]), row["comment"], list(row["key_columns"])


def gate(catalog: DataFrame, instance: str, schema: str, table: str):
    """Schema gate for one table: ``(schema_ok, comment)``."""
    ok, comment, _ = gate_with_keys(catalog, instance, schema, table)
    return ok, comment


def key_columns(catalog: DataFrame, instance: str, schema: str, table: str, side: int = 1) -> list[str]:
    """Key column names of one table and side, in position order (one small row collected)."""
    masks = key_mask_per_table(catalog.where(
        (F.col("instance_name") == instance) & (F.col("schema_name") == schema)
        & (F.col("table_name") == table) & (F.col("side") == side)))
    row = masks.first()
    return list(row["key_columns"]) if row else []
