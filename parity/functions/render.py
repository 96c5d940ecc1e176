"""Render rows and values as text for reports, comments and text-mode checks.

All helpers return Spark column expressions, so rendering runs inside the
JVM with whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

FIELD_SEP = "\u0001"      # separator between the values of a rendered row
NULL_TOKEN = "\\N"        # how a NULL value is written in reports and exports
KEY_SEP = "\t"            # separator between the values of a composite key

# Report escapes: each character found inside a value and the two-character
# sequence written for it (the backslash itself is handled first).
REPORT_ESCAPES = [
    ("\\", "\\\\"),
    (";", "\\;"),
    ("\u0001", "\\1"),
    ("\t", "\\t"),
    ("\r", "\\r"),
    ("\n", "\\n"),
]

MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"


# The same for text whose only separator is TAB.
KEY_ESCAPES = [(char, written) for char, written in REPORT_ESCAPES if char not in ";\u0001"]


def escape_report_text(col: Column, escapes: list[tuple[str, str]] = REPORT_ESCAPES) -> Column:
    """Backslash-escape separators and line breaks so a value stays on one report line."""
    out = col
    for char, replacement in escapes:
        out = F.replace(out, F.lit(char), F.lit(replacement))
    return out


def _is_timestamp(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.TimestampType, T.TimestampNTZType))


def value_text(col: Column, dtype: T.DataType) -> Column:
    """Plain text of a value: timestamps with microseconds, others cast to string."""
    if _is_timestamp(dtype):
        return F.date_format(col, MICROS_FORMAT)
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def report_value(col: Column, dtype: T.DataType) -> Column:
    """A value as written in a diff report: escaped text, NULL as ``\\N``."""
    return F.coalesce(escape_report_text(value_text(col, dtype)), F.lit(NULL_TOKEN))


def report_row(cols: list[Column], dtypes: list[T.DataType]) -> Column:
    """A whole row as written in a diff report: values joined by U+0001."""
    return F.concat_ws(FIELD_SEP, *[report_value(c, t) for c, t in zip(cols, dtypes)])


def report_row_of_struct(struct_col: str, schema: T.StructType, fields: list[str]) -> Column:
    """``report_row`` for named fields of a struct column."""
    types = {f.name: f.dataType for f in schema.fields}
    return report_row([F.col(f"{struct_col}.{name}") for name in fields], [types[n] for n in fields])


def legacy_timestamp_text(col: Column) -> Column:
    """Timestamp text as legacy text-based verification printed it.

    ``yyyy-MM-dd HH:mm:ss`` then ``.`` and the fraction without trailing zeros,
    or ``.0`` for a whole second.
    """
    fraction = F.regexp_replace(F.date_format(col, "SSSSSS"), "0+$", "")
    fraction = F.when(fraction == "", F.lit("0")).otherwise(fraction)
    return F.concat(F.date_format(col, SECONDS_FORMAT), F.lit("."), fraction)


def legacy_value_text(col: Column, dtype: T.DataType) -> Column:
    """A value as a text-based comparison sees it; NULL becomes ''."""
    text = legacy_timestamp_text(col) if _is_timestamp(dtype) else value_text(col, dtype)
    return F.coalesce(text, F.lit(""))


def legacy_row_text(cols: list[Column], dtypes: list[T.DataType]) -> Column:
    """A whole row as one text line, values joined by U+0001, NULL as ''."""
    return F.concat_ws(FIELD_SEP, *[legacy_value_text(c, t) for c, t in zip(cols, dtypes)])
