"""Write a line diff as text records ``<line> TAB <side>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def line_diff_records(diff: DataFrame) -> DataFrame:
    """The text record of each diff row: the line, a TAB, the side digit."""
    return diff.select(F.concat_ws("\t", F.col("line"), F.col("side").cast("string")).alias("value"))


def write_line_diff(diff: DataFrame, path: str) -> None:
    """Write the records as UTF-8 text, LF after each; fails if ``path`` exists.

    Files are written in parallel, one per partition; the set of records
    does not depend on their number or order.
    """
    line_diff_records(diff).write.mode("errorifexists").option("lineSep", "\n").text(path)
