"""Which columns of a changed key differ, cell by cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from parity.functions.render import value_text
from parity.operators.compare import CHANGED


def cell_differs(column: str) -> Column:
    """Whether the two kept values of ``column`` differ (NULL equals NULL)."""
    return ~F.col(f"src_row.{column}").eqNullSafe(F.col(f"dst_row.{column}"))


def changed_columns_per_key(compared: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per changed key, the names of the differing columns in column order."""
    names = F.array(*[F.when(cell_differs(c), F.lit(c)) for c in columns])
    return (compared.where(F.col("status") == CHANGED)
            .select(*keys, F.filter(names, lambda x: x.isNotNull()).alias("changed_columns"))
            .withColumn("n_changed", F.size("changed_columns").cast("int")))


def changed_cell_detail(compared: DataFrame, keys: Sequence[str], columns: Sequence[str],
                        schema: T.StructType) -> DataFrame:
    """One row per differing cell of a changed key: column name and both values as text."""
    types = {f.name: f.dataType for f in schema.fields}
    cells = F.array(*[
        F.when(cell_differs(c), F.struct(
            F.lit(c).alias("column_name"),
            value_text(F.col(f"src_row.{c}"), types[c]).alias("src_value"),
            value_text(F.col(f"dst_row.{c}"), types[c]).alias("dst_value")))
        for c in columns])
    return (compared.where(F.col("status") == CHANGED)
            .select(*keys, F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("_cell"))
            .select(*keys, "_cell.column_name", "_cell.src_value", "_cell.dst_value"))


def column_mismatch_counts(compared: DataFrame, columns: Sequence[str], first_position: int = 2) -> DataFrame:
    """Per column (zeros included): changed keys differing there, and of those,
    keys where exactly one side is NULL.  One aggregation, then an unpivot."""
    aggs = []
    for i, c in enumerate(columns):
        one_null = F.col(f"src_row.{c}").isNull() != F.col(f"dst_row.{c}").isNull()
        aggs.append(F.count_if(cell_differs(c)).alias(f"d{i}"))
        aggs.append(F.count_if(cell_differs(c) & one_null).alias(f"n{i}"))
    counts = compared.where(F.col("status") == CHANGED).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.lit(first_position + i).cast("int").alias("position"),
                              F.col(f"d{i}").alias("changed_keys"),
                              F.col(f"n{i}").alias("null_vs_value"))
                     for i, c in enumerate(columns)])
    return counts.select(F.inline(rows))


# Texts a copy may hold where the source has NULL.
NULL_MARKERS = ("\\N", "null", "NULL")


# White space for the whitespace rule: ASCII control spaces and every Unicode separator
# (ordinary and no-break spaces included).
WHITE = "[\\t\\n\\x0B\\f\\r\\p{Z}]"


def _squeezed(c: Column) -> Column:
    """Text without surrounding white space and with runs of white space reduced to one space."""
    trimmed = F.regexp_replace(c, f"^{WHITE}+|{WHITE}+$", "")
    return F.regexp_replace(trimmed, f"{WHITE}+", " ")


def _text_kind(s: Column, d: Column) -> Column:
    both = s.isNotNull() & d.isNotNull()
    return (F.when(s.isNull() & (d == ""), F.lit("null_to_empty"))
            .when((s == "") & d.isNull(), F.lit("empty_to_null"))
            .when(s.isNull() & d.isin(*NULL_MARKERS), F.lit("null_to_marker"))
            .when(d.isin(*NULL_MARKERS), F.lit("replaced_by_marker"))
            .when(both & (F.lower(s) == F.lower(d)), F.lit("case"))
            .when(both & (_squeezed(s) == _squeezed(d)), F.lit("whitespace"))
            .when(both & (s.try_cast("decimal(38,10)") == d.try_cast("decimal(38,10)")), F.lit("number_format"))
            .otherwise(F.lit("other")))


def _time_kind(s: Column, d: Column) -> Column:
    both = s.isNotNull() & d.isNotNull()
    micros = F.timestamp_diff("MICROSECOND", s, d)
    return (F.when(both & (F.date_trunc("second", s) == F.date_trunc("second", d)), F.lit("lost_fraction"))
            .when(both & (micros % F.lit(3_600_000_000) == 0), F.lit("hour_shift"))
            .otherwise(F.lit("other")))


def change_kinds(compared: DataFrame, columns: Sequence[str], schema: T.StructType) -> DataFrame:
    """Per column and kind of difference, how many changed keys show it.

    Each differing cell of a changed key is classified by the first rule
    that fits: NULL written as '' (or back), NULL written as a marker text,
    a value replaced by a marker text, a case change, a change of white
    space (Unicode spaces included), the same number written differently,
    a timestamp that lost its fraction of a second or moved by whole hours,
    else 'other'.
    """
    types = {f.name: f.dataType for f in schema.fields}
    cells = []
    for c in columns:
        s, d = F.col(f"src_row.{c}"), F.col(f"dst_row.{c}")
        if isinstance(types[c], (T.TimestampType, T.TimestampNTZType)):
            kind = _time_kind(s, d)
        elif isinstance(types[c], T.StringType):
            kind = _text_kind(s, d)
        else:
            kind = F.lit("other")
        cells.append(F.when(cell_differs(c), F.struct(F.lit(c).alias("column_name"), kind.alias("kind"))))
    exploded = (compared.where(F.col("status") == CHANGED)
                .select(F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("_c")))
    return exploded.groupBy("_c.column_name", "_c.kind").agg(F.count(F.lit(1)).alias("cells"))
