"""Delimited text exports that read back to exactly the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parity.functions.render import FIELD_SEP, NULL_TOKEN

MICROS = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def export_options(sep: str = FIELD_SEP, null_token: str = NULL_TOKEN) -> dict[str, str]:
    """CSV options shared by the writer and the reader of an export.

    Values holding the separator, quotes or line breaks are quoted (quotes
    doubled); spaces are kept; NULL is written as the null token; timestamps
    keep microseconds; text is UTF-8.
    """
    return {
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": null_token,
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": MICROS,
        "timestampFormat": MICROS,
        "encoding": "UTF-8",
        "header": "false",
        # Named, so that a CR inside the first value isn't taken for the line separator.
        "lineSep": "\n",
    }


def export_delimited(df: DataFrame, path: str, sep: str = FIELD_SEP, null_token: str = NULL_TOKEN) -> None:
    """Replace the folder ``path`` with ``df`` written as delimited text, one file per task."""
    df.write.mode("overwrite").options(**export_options(sep, null_token)).csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType, sep: str = FIELD_SEP,
                null_token: str = NULL_TOKEN) -> DataFrame:
    """Read an export written by :func:`export_delimited` with the same schema and options.

    Quoted values may span lines, so each file is read by one task; an
    export written by many tasks is still read in parallel, file by file.
    """
    opts = export_options(sep, null_token)
    opts.pop("emptyValue")
    return (spark.read.schema(schema).options(**opts).option("multiLine", "true")
            .option("mode", "FAILFAST").csv(path))
