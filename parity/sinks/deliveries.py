"""Keep the current copy of a table that comes in deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from parity import workdir
from parity.operators.compare import value_columns

CURRENT = "current-"


def merge_deliveries(rows: DataFrame, keys: Sequence[str], number: str, store: str) -> DataFrame:
    """Merge delivered ``rows`` into the current copy kept in the folder ``store``, and return it.

    Each key keeps its row with the greatest delivery ``number``; of several the greatest,
    column by column, NULL lowest.  So deliveries may come in any order, together or
    one by one, and again.  Rows without a complete key are kept apart, in a ``rejected`` folder
    of the same version.  Each merge writes a new version; one that stopped is overwritten.
    """
    spark, keys, columns = rows.sparkSession, list(keys), rows.columns
    done = [int(name.removeprefix(CURRENT)) for name in workdir.list_subfolders(spark, store)
            if name.startswith(CURRENT) and workdir.is_complete_output(spark, f"{store}/{name}")]
    last = max(done, default=0)
    rows.where(F.array_contains(F.array(*[F.col(k).isNull() for k in keys]), True)).write.mode("overwrite").parquet(f"{store}/rejected-{last + 1}")
    merged = rows.dropna(how="any", subset=keys)
    if last:
        merged = merged.unionByName(spark.read.parquet(f"{store}/{CURRENT}{last}"))
    others = [c for c in value_columns(rows, keys) if c != number]
    newest = merged.groupBy(*keys).agg(F.max(F.struct(number, *others)).alias("newest")).select(*keys, "newest.*").select(*columns)
    path = f"{store}/{CURRENT}{last + 1}"
    newest.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
