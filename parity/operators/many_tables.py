"""Keyed comparison of many tables of different layouts in one plan.

Rows come as text lines, cells separated by U+0001, each tagged with its table and
side.  Every table's own key positions cut the key out of its lines, so one
aggregation by table and key pairs the rows of all tables at once: a thousand small
tables cost no more jobs than one large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from parity.functions.joins import small_side
from parity.functions.render import FIELD_SEP, KEY_SEP, NULL_TOKEN, escape_report_text
from parity.operators.alignment import SHARED
from parity.operators.compare import CHANGED, MATCH, SOURCE_ONLY, status_expr
from parity.operators.sampling import REGISTER_COLUMNS, VERDICT_CODES, verdict_comment
from parity.sources.catalog import TABLE_COLUMNS


def _cells(line: str) -> Column:
    return F.split(line, FIELD_SEP, -1)


def keyed_lines(lines: DataFrame, gates: DataFrame) -> DataFrame:
    """Lines of the tables that pass their gate, with the ``key`` cut out by the table's key positions.

    ``gates`` comes from ``schema.table_gates``.  A key is a list of cells; one that the
    line lacks is NULL.  In a table without key columns the whole line is the key.
    """
    tables = small_side(gates.where("schema_ok").select(*TABLE_COLUMNS, "key_positions"))
    key = (F.when(F.size("key_positions") == 0, F.array("line"))
           .otherwise(F.transform("key_positions", lambda p: F.get(_cells("line"), p - 1))))
    return lines.join(tables, TABLE_COLUMNS).select(*TABLE_COLUMNS, "side", "line", key.alias("key"))


def shared_cells(lines: DataFrame, aligned: DataFrame) -> DataFrame:
    """Lines cut down to the columns that both sides have, in the source's order, with their ``key``.

    ``aligned`` comes from ``alignment.align_columns``.  ``line`` is a list of cells here.  If the
    source has no key columns, or the copy lacks one, all shared cells are the key.
    """
    shared = F.array_sort(F.filter("columns", lambda c: c["kind"].isin(*SHARED)))
    whole = ~F.exists("columns", lambda c: c["is_key"]) | F.exists("columns", lambda c: c["is_key"] & c["copy_position"].isNull())
    tables = small_side(aligned.select(*TABLE_COLUMNS, shared.alias("shared"), whole.alias("whole")))
    position = lambda c: F.when(F.col("side") == 1, c["source_position"]).otherwise(c["copy_position"])
    cells = lambda columns: F.transform(columns, lambda c: F.get(_cells("line"), position(c) - 1))
    key = F.filter("shared", lambda c: c["is_key"] | F.col("whole"))
    cut = lines.join(tables, TABLE_COLUMNS).select(*TABLE_COLUMNS, "side", cells(F.col("shared")).alias("cells"), cells(key).alias("key"))
    return cut.withColumnRenamed("cells", "line")


def compare_keyed_lines(keyed: DataFrame) -> DataFrame:
    """One row per table and key: ``src_n``, ``dst_n``, ``status`` and the kept lines ``src_row``, ``dst_row``.

    Lines (or lists of cells) compare exactly, as text; a side keeps its greatest line of a key.
    """
    on = lambda side: F.col("side") == side
    return keyed.groupBy(*TABLE_COLUMNS, "key").agg(
        F.count_if(on(1)).alias("src_n"), F.count_if(on(2)).alias("dst_n"),
        F.max(F.when(on(1), F.col("line"))).alias("src_row"),
        F.max(F.when(on(2), F.col("line"))).alias("dst_row")).withColumn("status", status_expr())


def line_report(compared: DataFrame) -> Column:
    """The diff report's line for a key of :func:`compare_keyed_lines`; NULL when the key matches."""
    escaped = lambda cells: F.transform(cells, lambda c: F.when(c.isNull() | (c == NULL_TOKEN), NULL_TOKEN).otherwise(escape_report_text(c)))
    split = isinstance(compared.schema["src_row"].dataType, T.ArrayType)
    row = lambda line: F.array_join(escaped(F.col(line) if split else _cells(line)), FIELD_SEP)
    key, status = F.array_join(escaped(F.col("key")), KEY_SEP), F.col("status")
    return (F.when(status == MATCH, None).when(status == CHANGED, F.concat_ws(";", F.lit("0"), key, row("src_row"), row("dst_row")))
            .when(status == SOURCE_ONLY, F.concat_ws(";", F.lit("1"), key, row("src_row")))
            .otherwise(F.concat_ws(";", F.lit("2"), key, row("dst_row"))))


def summarize_tables(outcomes: DataFrame) -> DataFrame:
    """Per table: rows of each side, matching and other keys, and keys with uneven row counts."""
    return outcomes.groupBy(*TABLE_COLUMNS).agg(
        F.sum("src_n").alias("source"), F.sum("dst_n").alias("dest"), F.count_if(F.col("status") == MATCH).alias("match"),
        F.count_if(F.col("status") != MATCH).alias("diff"), F.count_if(F.col("src_n") != F.col("dst_n")).alias("uneven"))


def registered_keys(register: DataFrame, gates: DataFrame) -> DataFrame:
    """The register with ``key``: the key a row names, as a list of cells, or NULL if it names none.

    The row must list exactly its table's key columns, in order, and as many
    values, both joined by TAB; spaces around values don't count.
    """
    values, columns = F.split("table_key_value", KEY_SEP, -1), F.col("key_columns")
    names = F.col("schema_ok") & (F.size(columns) > 0) & (F.col("table_key_desc") == F.array_join(columns, KEY_SEP)) & (F.size(values) == F.size(columns))
    tables = small_side(gates.select(*TABLE_COLUMNS, "schema_ok", "key_columns"))
    return register.join(tables, TABLE_COLUMNS, "left").select(
        *REGISTER_COLUMNS, F.when(names, F.transform(values, lambda v: F.trim(v))).alias("key"))


def check_registered_lines(register: DataFrame, lines: DataFrame, gates: DataFrame, now: Column) -> DataFrame:
    """The register with new verdicts on rows whose key occurs on either side; all other rows unchanged.

    Only lines of registered keys are compared.
    """
    named = registered_keys(register, gates)
    on = [*TABLE_COLUMNS, "key"]
    wanted = small_side(named.where("key is not null").select(*on).distinct())
    compared = compare_keyed_lines(keyed_lines(lines, gates).join(wanted, on, "left_semi"))
    code = F.create_map(*[F.lit(x) for pair in VERDICT_CODES.items() for x in pair])
    verdicts = compared.select(*on, code[F.col("status")].cast("int").alias("code"),
                               verdict_comment(F.col("status"), F.col("src_row"), F.col("dst_row")).alias("told"))
    checked = lambda new, old: F.when(F.col("code").isNotNull(), new).otherwise(F.col(old)).alias(old)
    return named.join(verdicts, on, "left").select(
        *REGISTER_COLUMNS[:6], checked(F.col("code"), "check_result"), checked(F.col("told"), "check_result_comment"), checked(now, "check_time"))
