"""Sample register workflow jobs of a workspace."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parity import workdir
from parity.operators import sampling as smp
from parity.plans import workspace as ws
from parity.sinks.snapshots import write_snapshot

KEY_SCHEMA = T.StructType([T.StructField("id", T.LongType())])


def _table(table: ws.TableId):
    return table.instance, table.schema, table.table


def sample_keys(spark: SparkSession, folder: str, table: ws.TableId = ws.DEFAULT_TABLE) -> DataFrame:
    return smp.load_sample_keys(ws.sample_register(spark, folder), *_table(table), KEY_SCHEMA)


def load_sample_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Typed keys registered for the verified table."""
    return sample_keys(spark, folder)


def filter_by_key_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Copy rows whose key values appear in the registered key lists."""
    return smp.filter_by_key_lists(ws.copy(spark, folder), sample_keys(spark, folder))


def draw_sample(spark: SparkSession, folder: str, n: int = ws.DEFAULT_SAMPLE_SIZE,
                seed: int = ws.DEFAULT_SEED) -> DataFrame:
    """A repeatable sample of ``n`` keys from both sides."""
    return smp.draw_sample(ws.source(spark, folder), ws.copy(spark, folder), ws.KEYS, n, seed)


def check_sample(spark: SparkSession, folder: str, now: dt.datetime = ws.DEFAULT_NOW) -> DataFrame:
    """Verdicts for the registered keys found on either side."""
    return smp.check_sample(ws.source(spark, folder), ws.copy(spark, folder), sample_keys(spark, folder), now)


def apply_sample_results(spark: SparkSession, folder: str, now: dt.datetime = ws.DEFAULT_NOW,
                         out: str | None = None) -> DataFrame:
    """The register with new verdicts applied, written as a new snapshot."""
    updated = smp.apply_sample_results(ws.sample_register(spark, folder), check_sample(spark, folder, now),
                                       *_table(ws.DEFAULT_TABLE))
    return write_snapshot(updated, out or workdir.new_run_folder(spark, "sample-register"))


def append_pending(spark: SparkSession, register: DataFrame, drawn: DataFrame, table: ws.TableId,
                   now: dt.datetime, appended: str) -> DataFrame:
    """Append a pending row per drawn key to the register folder ``appended``.

    Only the new rows are written (cost follows the sample, not the
    register); the register is read back as the existing rows plus every
    row appended so far.  Invalid keys (NULL, or holding a TAB) raise before
    anything is written.
    """
    pending = smp.pending_rows(drawn, table.instance, table.schema, table.table, now)
    pending.write.mode("append").parquet(appended)
    return register.select(*smp.REGISTER_COLUMNS).unionByName(spark.read.parquet(appended))


def register_sample(spark: SparkSession, folder: str, now: dt.datetime = ws.DEFAULT_NOW,
                    n: int = ws.DEFAULT_SAMPLE_SIZE, seed: int = ws.DEFAULT_SEED,
                    out: str | None = None) -> DataFrame:
    """The register with a pending row appended per drawn key."""
    drawn = draw_sample(spark, folder, n, seed)
    return append_pending(spark, ws.sample_register(spark, folder), drawn, ws.DEFAULT_TABLE, now,
                          out or workdir.new_run_folder(spark, "sample-register-appended"))


def sample_verdict_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, keys, pending and verdict split per registered table."""
    return smp.verdict_summary(ws.sample_register(spark, folder))


def stale_sample_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Register rows still pending or checked before registration."""
    return smp.stale_rows(ws.sample_register(spark, folder))


def malformed_sample_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Register rows whose key text does not fit the key names."""
    return smp.malformed_rows(ws.sample_register(spark, folder))


def sample_keys_absent_both(spark: SparkSession, folder: str) -> DataFrame:
    """Registered keys that neither side holds."""
    return smp.keys_absent_both(ws.source(spark, folder), ws.copy(spark, folder), sample_keys(spark, folder))


def sample_verdict_drift(spark: SparkSession, folder: str, now: dt.datetime = ws.DEFAULT_NOW) -> DataFrame:
    """Keys whose new verdict differs from the last stored one."""
    stored = smp.stored_verdicts(ws.sample_register(spark, folder), *_table(ws.DEFAULT_TABLE), KEY_SCHEMA)
    return smp.verdict_drift(stored, check_sample(spark, folder, now))


def sample_estimated_match_rate(spark: SparkSession, folder: str, seed: int = ws.DEFAULT_SEED) -> DataFrame:
    """Status shares estimated from a random sample of at least 20,000 keys."""
    return smp.estimated_match_rate(ws.source(spark, folder), ws.copy(spark, folder), ws.KEYS, seed)
