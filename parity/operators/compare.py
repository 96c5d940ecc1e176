"""Keyed comparison of a source table and its copy.

The core is :func:`keyed_pairs`: both sides are tagged, stacked and grouped by
key in ONE aggregation.  Per key it yields the row count of each side and the
kept row of each side (the greatest row, NULL lowest, strings by code point).
Compared with "collapse each side, then full outer join", this plans a single
hash exchange, needs no null-safe join condition (a NULL key is simply one
group) and is immune to hot keys: partial aggregation folds a key's rows into
one row per map task before the shuffle, so a key carried by a third of the
table costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

MATCH = "match"
CHANGED = "changed"
SOURCE_ONLY = "source_only"
DEST_ONLY = "dest_only"
STATUSES = (MATCH, CHANGED, SOURCE_ONLY, DEST_ONLY)

SRC_SIDE = 1
DST_SIDE = 2


def _check_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    keys = list(keys)
    if not keys:
        raise ValueError("a keyed comparison needs at least one key column; "
                         "use the line diff for tables without a key")
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} not in {df.columns}")
    return keys


def value_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """All non-key columns of ``df`` in column order."""
    return [c for c in df.columns if c not in set(keys)]


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    """Equal types, ignoring nullability of nested fields and values."""
    return a.simpleString() == b.simpleString()


def _common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    if _same_type(a, b):
        return a
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(a, integral) and isinstance(b, integral):
        return T.LongType()
    floating = (T.FloatType, T.DoubleType)
    if isinstance(a, integral + floating) and isinstance(b, integral + floating) and isinstance(a, integral) != isinstance(b, integral):
        return T.StringType()
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        if isinstance(a, (T.DecimalType,) + integral) and isinstance(b, (T.DecimalType,) + integral):
            return T.DecimalType(38, max(getattr(a, "scale", 0), getattr(b, "scale", 0)))
        return T.DoubleType()
    if isinstance(a, (T.TimestampType, T.TimestampNTZType, T.DateType)) and \
            isinstance(b, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return T.TimestampNTZType()
    return T.StringType()


def _as_type(name: str, have: T.DataType, want: T.DataType) -> Column:
    """Column ``name`` cast to ``want``; whole floating-point numbers read as integers do."""
    col = F.col(name)
    if _same_type(have, want):
        return col
    if isinstance(have, (T.FloatType, T.DoubleType)) and isinstance(want, T.StringType):
        whole = (col == F.floor(col)) & (F.abs(col) < float(2 ** 63))
        return F.coalesce(F.when(whole, col.try_cast("bigint").cast("string")), col.cast("string")).alias(name)
    return col.cast(want).alias(name)


def align_types(src: DataFrame, dst: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Cast columns whose types differ between the sides to a common type.

    Numerics widen to a common numeric type.  An integer and a floating-point
    column are compared as text, because a double can't hold every integer; so
    is any other disagreement.  Columns that already agree are left untouched, so the
    scan keeps its pushed-down filters and pruned columns.
    """
    s_types = {f.name: f.dataType for f in src.schema.fields}
    d_types = {f.name: f.dataType for f in dst.schema.fields}
    src_cols, dst_cols = [], []
    for c in columns:
        common = _common_type(s_types[c], d_types[c])
        src_cols.append(_as_type(c, s_types[c], common))
        dst_cols.append(_as_type(c, d_types[c], common))
    return src.select(*src_cols), dst.select(*dst_cols)


def comparable(col: Column, dtype: T.DataType) -> Column:
    """Map types without a total order (maps) to an ordered equivalent."""
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(col))
    return col


def keyed_pairs(src: DataFrame, dst: DataFrame, keys: Sequence[str],
                columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct key on either side.

    Columns: the keys, ``src_n`` and ``dst_n`` (rows per side, 0 when absent)
    and ``src_row`` / ``dst_row`` (structs of the value columns; the greatest
    row of that side, NULL when the side lacks the key).
    """
    keys = _check_keys(src, keys)
    _check_keys(dst, keys)
    columns = list(columns) if columns is not None else value_columns(src, keys)
    src_a, dst_a = align_types(src, dst, keys + columns)
    types = {f.name: f.dataType for f in src_a.schema.fields}

    def tagged(df: DataFrame, side: int) -> DataFrame:
        row = F.struct(*[comparable(F.col(c), types[c]).alias(c) for c in columns])
        return df.select(*keys, row.alias("_row"), F.lit(side).alias("_side"))

    stacked = tagged(src_a, SRC_SIDE).unionByName(tagged(dst_a, DST_SIDE))
    is_src = F.col("_side") == SRC_SIDE
    is_dst = F.col("_side") == DST_SIDE
    return stacked.groupBy(*keys).agg(
        F.count_if(is_src).alias("src_n"),
        F.count_if(is_dst).alias("dst_n"),
        F.max(F.when(is_src, F.col("_row"))).alias("src_row"),
        F.max(F.when(is_dst, F.col("_row"))).alias("dst_row"),
    )


def status_expr() -> Column:
    """Status of a key from :func:`keyed_pairs` columns."""
    return (F.when(F.col("src_n") == 0, F.lit(DEST_ONLY))
            .when(F.col("dst_n") == 0, F.lit(SOURCE_ONLY))
            .when(F.col("src_row") == F.col("dst_row"), F.lit(MATCH))
            .otherwise(F.lit(CHANGED)))


def compare(src: DataFrame, dst: DataFrame, keys: Sequence[str],
            columns: Sequence[str] | None = None) -> DataFrame:
    """:func:`keyed_pairs` plus a ``status`` column (the full comparison)."""
    return keyed_pairs(src, dst, keys, columns).withColumn("status", status_expr())


def compare_rows(src: DataFrame, dst: DataFrame, keys: Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct key: keys, ``status``, ``src_n``, ``dst_n``.

    A NULL key is one key value of its own.  Rows are equal when every value
    is equal, NULL equal to NULL and different from ''.
    """
    keys = list(keys)
    return compare(src, dst, keys, columns).select(*keys, "status", "src_n", "dst_n")


def expand_rows(compared: DataFrame, keys: Sequence[str], columns: Sequence[str],
                prefixes: tuple[str, str] = ("src_", "dst_")) -> DataFrame:
    """Flatten the ``src_row``/``dst_row`` structs into prefixed columns."""
    sp, dp = prefixes
    return compared.select(
        *keys,
        *[F.col(f"src_row.{c}").alias(f"{sp}{c}") for c in columns],
        *[F.col(f"dst_row.{c}").alias(f"{dp}{c}") for c in columns],
    )


def changed_rows(src: DataFrame, dst: DataFrame, keys: Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Keys on both sides whose kept rows differ, both versions side by side."""
    keys = list(keys)
    columns = list(columns) if columns is not None else value_columns(src, keys)
    compared = compare(src, dst, keys, columns).where(F.col("status") == CHANGED)
    return expand_rows(compared, keys, columns)


def _distinct_key_struct(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # The key as a struct compares NULL with NULL as equal, so a plain
    # equi-join pairs NULL keys; ``distinct`` pre-aggregates map-side, which
    # shrinks a hot key to one row per task before the shuffle.
    return df.select(F.struct(*keys).alias("_k")).distinct()


def rows_without_partner(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row of ``left`` whose key occurs in no row of ``right`` (NULL matches NULL)."""
    keys = list(keys)
    cols = left.columns
    probe = left.withColumn("_k", F.struct(*keys))
    return probe.join(_distinct_key_struct(right, keys), "_k", "left_anti").select(*cols)


def source_only_rows(src: DataFrame, dst: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is missing from the copy, repeats kept."""
    return rows_without_partner(src, dst, keys)


def dest_only_rows(src: DataFrame, dst: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Copy rows whose key does not exist in the source, repeats kept."""
    return rows_without_partner(dst, src, keys)


def with_key(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Each row with its key text (key values in column order, TAB-joined, NULL as '').

    ``keys`` is a list of key column names or a ``0``/``1`` key mask over the
    columns (for example ``"1100"``).
    """
    from parity.functions.keys import key_text, keys_from_mask

    if isinstance(keys, str):
        keys = keys_from_mask(df.columns, keys)
    ordered = [c for c in df.columns if c in set(keys)]
    if not ordered:
        raise ValueError("with_key needs at least one key column")
    return df.select(key_text([F.col(k) for k in ordered]).alias("key_text"), *df.columns)


def collapse_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the greatest row (NULL lowest) and ``n``, the rows carrying the key."""
    keys = _check_keys(df, keys)
    columns = value_columns(df, keys)
    grouped = df.groupBy(*keys).agg(F.max(F.struct(*columns)).alias("_row"), F.count(F.lit(1)).alias("n"))
    return grouped.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns], "n")


def compare_all_rows(src: DataFrame, dst: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with rows that have no equal partner, comparing every row of a key and not just the kept one.

    Columns: the keys, ``src_n`` and ``dst_n``; ``equal_rows`` (pairs of equal rows, as many as
    possible), ``changed_rows`` (unpaired rows that both sides have), ``lost_rows`` and
    ``extra_rows`` (what the source or the copy has beyond those).  Equal rows are counted,
    never joined, so a key with a million rows makes no pairs.
    """
    keys = _check_keys(src, keys)
    columns = keys + value_columns(src, keys)
    src, dst = align_types(src, dst, columns)
    types = {f.name: f.dataType for f in src.schema.fields}
    side = lambda df, n: df.select(*[comparable(F.col(c), types[c]).alias(c) for c in columns], F.lit(n).alias("_side"))
    count = lambda n: F.count_if(F.col("_side") == n)
    rows = side(src, SRC_SIDE).unionByName(side(dst, DST_SIDE)).groupBy(*columns).agg(count(SRC_SIDE).alias("s"), count(DST_SIDE).alias("d"))
    totals = rows.groupBy(*keys).agg(F.sum("s").alias("src_n"), F.sum("d").alias("dst_n"), F.sum(F.least("s", "d")).alias("equal_rows"))
    lost, extra = F.col("src_n") - F.col("equal_rows"), F.col("dst_n") - F.col("equal_rows")
    changed = F.least(lost, extra)
    return totals.where((lost > 0) | (extra > 0)).select(
        *keys, "src_n", "dst_n", "equal_rows", changed.alias("changed_rows"), (lost - changed).alias("lost_rows"), (extra - changed).alias("extra_rows"))
