"""Fingerprint, estimate and repair jobs of a workspace."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from parity import workdir
from parity.operators import approx, compare as cmp, fingerprint, repair
from parity.plans import workspace as ws
from parity.sinks.snapshots import write_snapshot
from parity.sinks.bucketed import BucketedTable, buckets_for_rows

log = logging.getLogger(__name__)


def table_fingerprint_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Whether source and copy hold the same multiset of rows."""
    return fingerprint.table_fingerprint_compare(ws.source(spark, folder), ws.copy(spark, folder))


def bisect_diff_ranges(spark: SparkSession, folder: str, fanout: int = 16, leaf_rows: int = 4096) -> DataFrame:
    """Non-matching keys located by fingerprint bisection of the key range.

    The rounds and ranges compared are logged and written as JSON into the
    run's folder.
    """
    result, stats = fingerprint.bisect_diff_ranges(ws.source(spark, folder), ws.copy(spark, folder), "id",
                                                   fanout, leaf_rows)
    out = workdir.new_run_folder(spark, "bisect")
    spark.createDataFrame([(json.dumps(stats),)], "value string").coalesce(1).write.text(f"{out}/stats")
    log.info("bisect stats written to %s: %s", out, stats)
    return result


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys per side and in the union."""
    return approx.approx_distinct_keys(ws.source(spark, folder), ws.copy(spark, folder), ws.KEYS)


def repair_changeset(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts, updates and deletes that would make the copy equal the source."""
    compared = cmp.compare(ws.source(spark, folder), ws.copy(spark, folder), ws.KEYS, ws.VALUE_COLUMNS)
    return repair.repair_changeset(compared, ws.KEYS, ws.VALUE_COLUMNS)


def merge_repair_into_copy(spark: SparkSession, folder: str, copy_root: str | None = None) -> DataFrame:
    """Merge the repair changeset into the copy in place, by key; the changeset is kept for audit.

    The copy is kept under ``copy_root`` as a table in hash buckets of the
    key (built from the workspace copy on first use).  Each merge writes its
    changeset to ``changesets/v=<n>`` and then rewrites only the buckets
    holding changed keys: rows of deleted and updated keys are removed,
    inserted and updated keys get the source row.  A second merge finds an
    empty changeset and changes nothing.
    """
    copy_root = copy_root or workdir.new_run_folder(spark, "copy")
    copy = ws.copy(spark, folder)
    table = BucketedTable(spark, f"{copy_root}/table", ws.KEYS, buckets_for_rows(copy.count()))
    table.initialise(copy)
    current = table.current()
    done = [v for v in workdir.list_subfolders(spark, f"{copy_root}/changesets")
            if v.startswith("v=") and workdir.is_complete_output(spark, f"{copy_root}/changesets/{v}")]
    compared = cmp.compare(ws.source(spark, folder), current, ws.KEYS, ws.VALUE_COLUMNS)
    changes = write_snapshot(repair.repair_changeset(compared, ws.KEYS, ws.VALUE_COLUMNS),
                             f"{copy_root}/changesets/v={len(done) + 1}")
    table.upsert(changes.select(*copy.columns, (F.col("action") != repair.DELETE).alias("_keep")))
    return table.current()
