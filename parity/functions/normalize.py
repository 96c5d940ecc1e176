"""Normalisation of values before a comparison that ignores cosmetic differences.

Spark has no built-in Unicode normalisation, so strings go through one
Arrow UDF built from vectorised pyarrow kernels (NFC, trim, lower-case):
no per-value Python call, no pandas conversion.  Everything else stays in
JVM expressions.
"""

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

# Texts that stand for a missing value after trimming: the empty string and
# the warehouse null marker (the word null, in any case, is checked as well).
NULL_WORDS = ("", "\\N")


def _make_normalize_udf():
    # Built inside a function so the UDF ships to Python workers by value and
    # does not require this package to be installed on the executors.  The
    # type hints are evaluated here, so pyarrow is imported before them.
    import pyarrow as pa
    import pyarrow.compute as pc

    null_words = NULL_WORDS

    @F.arrow_udf(T.StringType())
    def normalize_text(values: pa.Array) -> pa.Array:
        trimmed = pc.utf8_trim_whitespace(pc.utf8_normalize(values, "NFC"))
        lowered = pc.utf8_lower(trimmed)
        missing = pc.equal(lowered, "null")
        for word in null_words:
            missing = pc.or_(missing, pc.equal(trimmed, word))
        return pc.if_else(missing, pa.scalar(None, type=lowered.type), lowered)

    return normalize_text


_UDF = None


def normalize_text(col: Column) -> Column:
    """NFC, trim white space, lower-case; '', '\\N' and 'null' (any case) become NULL."""
    global _UDF
    if _UDF is None:
        _UDF = _make_normalize_udf()
    return _UDF(col)


def normalized_value(col: Column, dtype: T.DataType) -> Column:
    """The normalised form of one value of type ``dtype``."""
    if isinstance(dtype, T.StringType):
        return normalize_text(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_trunc("second", col).cast(dtype)
    return col
