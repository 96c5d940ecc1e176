"""Text diff report of a keyed comparison.

Layout: a header ``0;<key names>;<column names>`` then one line per
differing key: ``0;key;src;dst`` (changed), ``1;key;src`` (source only) or
``2;key;dst`` (copy only).  Rows are rendered with values joined by U+0001,
NULL as ``\\N``, timestamps to the microsecond, and separators and line
breaks inside values backslash-escaped, so every key stays on one line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from parity.functions.render import FIELD_SEP, KEY_SEP, NULL_TOKEN, escape_report_text, report_row, value_text
from parity.operators.compare import CHANGED, DEST_ONLY, MATCH, SOURCE_ONLY

HEADER_SECTION = 0
BODY_SECTION = 1


def report_header(keys: Sequence[str], columns: Sequence[str]) -> str:
    return f"0;{KEY_SEP.join(keys)};{FIELD_SEP.join(columns)}"


def report_line(keys: Sequence[str], columns: Sequence[str], schema: T.StructType) -> Column:
    """The report's line for a compared key; NULL when the key matches."""
    types = {f.name: f.dataType for f in schema.fields}
    key_text = F.concat_ws(KEY_SEP, *[F.coalesce(escape_report_text(value_text(F.col(k), types[k])),
                                                 F.lit(NULL_TOKEN)) for k in keys])
    value_cols = [c for c in columns if c not in set(keys)]

    def rendered(row: str):
        return report_row([F.col(k) for k in keys] + [F.col(f"{row}.{c}") for c in value_cols],
                          [types[k] for k in keys] + [types[c] for c in value_cols])

    status = F.col("status")
    return (F.when(status == CHANGED, F.concat_ws(";", F.lit("0"), key_text, rendered("src_row"), rendered("dst_row")))
            .when(status == SOURCE_ONLY, F.concat_ws(";", F.lit("1"), key_text, rendered("src_row")))
            .when(status == DEST_ONLY, F.concat_ws(";", F.lit("2"), key_text, rendered("dst_row"))))


def diff_report_lines(compared: DataFrame, keys: Sequence[str], columns: Sequence[str],
                      schema: T.StructType) -> DataFrame:
    """``(section, line)`` rows of the report: the header (0) and one body line (1) per non-match key."""
    body = compared.where(F.col("status") != MATCH).select(
        F.lit(BODY_SECTION).alias("section"), report_line(keys, columns, schema).alias("line"))
    ordered = list(keys) + [c for c in columns if c not in set(keys)]
    header = compared.sparkSession.createDataFrame([(HEADER_SECTION, report_header(keys, ordered))], "section int, line string")
    return header.unionByName(body)


def write_diff_report(report: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the report to ``path``, replacing an earlier report there as a whole.

    By default the header and body are written in parallel into
    ``section=0`` and ``section=1`` sub-folders.  ``single_file`` writes one
    file with the header first; it funnels the body through one task and is
    meant for small reports.
    """
    if single_file:
        (report.repartition(1).sortWithinPartitions("section").select("line")
         .write.mode("overwrite").text(path))
    else:
        report.write.mode("overwrite").partitionBy("section").text(path)


def read_diff_report(spark, path: str) -> DataFrame:
    """Read a partitioned report back as ``(section, line)``."""
    df = spark.read.option("lineSep", "\n").text(path)
    return df.select(F.col("section").cast("int"), F.col("value").alias("line"))
