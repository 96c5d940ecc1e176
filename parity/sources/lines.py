"""Line datasets: a text dataset as an unordered bag of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from parity import workdir
from parity.functions.joins import small_side


def strip_trailing_cr(col: Column) -> Column:
    """Remove one CR at the very end of a line (the rest of a CRLF terminator)."""
    return F.when(col.endswith("\r"), F.substring(col, F.lit(1), F.length(col) - 1)).otherwise(col)


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Scan text files as lines (``line``), ignoring file boundaries and offsets.

    By default LF, CR and CRLF all end a line and empty lines are kept; pass
    ``line_sep="\\n"`` to split on LF only.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path).select(F.col("value").alias("line"))


def lines_of(df: DataFrame, column: str = "line") -> DataFrame:
    """One ``line`` per row of a table of stored lines, one trailing CR removed."""
    return df.select(strip_trailing_cr(F.col(column)).alias("line"))


def read_numbered_lines(spark: SparkSession, path: str, partitions: str = "") -> DataFrame:
    """``file_name, line_no, line`` of all text files under ``path``; numbers count from 0 in each file.

    Only LF ends a line.  Large files are read in several blocks at once: a first
    pass counts the lines of each block, and running sums over a file's blocks give the
    number at which each starts.  ``partitions`` types the columns of a partitioned folder
    (such as ``"side int"``), which are kept.
    """
    names = [c.split()[0] for c in partitions.split(",") if c]
    reader = spark.read.option("lineSep", "\n").schema(", ".join(["value string", *filter(None, [partitions])]))
    # The place counts through the blocks that a task reads one after another.
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place"), F.col("value").alias("line"), *names)
    counted = workdir.cut_lineage(lines.groupBy("_file", "_block").agg(F.min("_place").alias("_first"), F.count("*").alias("_lines")))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counted.select("_file", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    numbered = lines.join(small_side(blocks), ["_file", "_block"])
    file_name = [] if "file_name" in names else [F.col("_file").alias("file_name")]
    return numbered.select(*names, *file_name, (F.col("_place") + F.col("_shift")).alias("line_no"), "line")
