"""Find text that a column's declared type can't represent, before a typed read turns it into NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from parity.functions.joins import small_side
from parity.functions.render import FIELD_SEP, NULL_TOKEN
from parity.sources.catalog import TABLE_COLUMNS

WHOLE_NUMBERS = ["tinyint", "int", "bigint"]
DECIMAL_TYPE = r"^decimal\(([0-9]+), ?([0-9]+)\)\z"
WHOLE_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?0*([0-9]*)(?:\.([0-9]+))?\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"


def fits_type(cell: Column, data_type: Column) -> Column:
    """Whether the text ``cell`` can be read as ``data_type`` without loss.

    Whole numbers must be in range, decimals must keep every digit, and timestamps must exist.
    Every text fits any other type.
    """
    fits = F.when(data_type == "timestamp", cell.rlike(TIMESTAMP_TEXT) & F.substring(cell, 1, 19).try_cast("timestamp_ntz").isNotNull())
    for name in WHOLE_NUMBERS:
        fits = fits.when(data_type == name, cell.rlike(WHOLE_TEXT) & cell.try_cast(name).isNotNull())
    precision, scale = (F.regexp_extract(data_type, DECIMAL_TYPE, n).try_cast("int") for n in (1, 2))
    digits = lambda n: F.length(F.regexp_extract(cell, DECIMAL_TEXT, n))
    decimal = cell.rlike(r"^-?[0-9]") & cell.rlike(DECIMAL_TEXT) & (digits(1) <= precision - scale) & (digits(2) <= scale)
    return fits.when(data_type.rlike(DECIMAL_TYPE), decimal).otherwise(True)


def type_losses(lines: DataFrame, columns: DataFrame) -> DataFrame:
    """Columns holding text that doesn't fit their type, with ``filled_cells`` and ``lost_cells``.

    ``lines`` has the rows of many tables as text (table names and ``line``), ``columns`` their
    column lists (table names, ``position``, ``column_name``, ``data_type``).  Cells that are
    missing or NULL count as neither.  Each task folds its lines to one row per column
    before anything is shuffled.
    """
    entry = F.struct("position", "column_name", "data_type")
    tables = small_side(columns.groupBy(*TABLE_COLUMNS).agg(F.collect_set(entry).alias("columns")))
    cells = (lines.join(tables, TABLE_COLUMNS).withColumn("cells", F.split("line", FIELD_SEP, -1))
             .select(*TABLE_COLUMNS, "cells", F.explode("columns").alias("column"))
             .select(*TABLE_COLUMNS, "column.*", F.get("cells", F.col("column.position") - 1).alias("cell"))
             .where(F.col("cell") != NULL_TOKEN))
    return (cells.groupBy(*TABLE_COLUMNS, "position", "column_name", "data_type")
            .agg(F.count("*").alias("filled_cells"), F.count_if(~fits_type(F.col("cell"), F.col("data_type"))).alias("lost_cells"))
            .where("lost_cells > 0"))
