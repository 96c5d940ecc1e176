"""Joins against key sets that are counted and measured before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest key set (rows) that is broadcast to every task; larger sets are
# joined with a shuffle instead.
BROADCAST_ROWS = 1_000_000
# Most bytes of a broadcast key set, written as JSON text.
BROADCAST_BYTES = 256 << 20


def small_side(keys: DataFrame, max_rows: int = BROADCAST_ROWS, known_rows: int | None = None,
               max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``keys`` marked for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes, else unchanged.

    The bounds are proven, not estimated: at most ``max_rows + 1`` rows are
    counted and measured.  A caller that knows the number of rows (for example
    the size of a drawn sample) saves that when it is too large.  Joining the big
    table against a broadcast key set filters it where it is read, with no
    shuffle of its rows.
    """
    if known_rows is not None and known_rows > max_rows:
        return keys
    size = F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))
    rows, total = keys.limit(max_rows + 1).agg(F.count(F.lit(1)), size).first()
    return F.broadcast(keys) if rows <= max_rows and total <= max_bytes else keys


def restrict_to_keys(df: DataFrame, keys: DataFrame, key_columns: list[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULL matching NULL) is in ``keys``, which may be broadcast.

    ``keys`` holds a single struct column ``_k`` of the key columns.
    """
    return df.withColumn("_k", F.struct(*key_columns)).join(keys, "_k", "left_semi").drop("_k")
