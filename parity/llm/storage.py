"""Intermediate tables kept as Parquet in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parity.sources.tables import read_table
from parity.workdir import new_run_folder

# Rows handed to a Python worker at once; whole texts may be long.
BATCH_ROWS = 1000
_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Lower the session's batch size for Python functions to ``BATCH_ROWS``, if it is larger.

    The setting stays, because results are computed after a job returns them.
    """
    if not 0 < int(spark.conf.get(_BATCH_KEY)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_KEY, BATCH_ROWS)


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """A table of texts, read in a session whose Python workers take small batches."""
    small_batches(spark)
    return read_table(spark, folder, name)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back.

    Later steps read the stored rows instead of computing them again, and the
    rows survive the loss of any executor.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
