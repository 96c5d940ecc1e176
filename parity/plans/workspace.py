"""Workspace layout: table names, the verified table's identity, defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from parity.sources.tables import read_table

SOURCE = "replica_src"
COPY = "replica_dst"
LINES_SOURCE = "lines_src"
LINES_COPY = "lines_dst"
CATALOG = "column_catalog"
SAMPLE_REGISTER = "sample_check"
AUDIT = "verify_data"


@dataclass(frozen=True)
class TableId:
    """Identity of a source table: database instance, schema and table name."""

    instance: str
    schema: str
    table: str

    @property
    def label(self) -> str:
        """``<instance>_<schema>_<table>``, as used in report file names."""
        return f"{self.instance}_{self.schema}_{self.table}"


# The source table whose copy the workspace jobs verify by default.
DEFAULT_TABLE = TableId("198.51.100.23", "core", "acct_replica")
# Key and column layout of that table, in column order.
KEYS = ["id"]
VALUE_COLUMNS = ["nam1", "nam2", "nam3", "nam4", "nam5", "nam6", "nam7", "nam8", "nam9", "nam10", "datetime"]
COLUMNS = KEYS + VALUE_COLUMNS

# Fixed clock and seed for repeatable runs of the workspace reports.
DEFAULT_NOW = dt.datetime(2027, 1, 1, 0, 0, 0)
DEFAULT_SEED = 42
DEFAULT_SAMPLE_SIZE = 500


def source(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SOURCE)


def copy(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COPY)


def lines_source(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES_SOURCE)


def lines_copy(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES_COPY)


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOG)


def sample_register(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SAMPLE_REGISTER)


def audit_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AUDIT)
