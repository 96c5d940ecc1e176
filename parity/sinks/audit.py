"""Append-only audit history of verification runs, idempotent per run id.

Each run writes its record into its own folder ``<root>/run_id=<id>``
with overwrite semantics, so rerunning a stopped job replaces its own
record instead of adding a second one, and earlier records never change.
The full history is the legacy table (if any) plus every run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parity import workdir
from parity.operators.audit import AUDIT_SCHEMA

AUDIT_COLUMNS = [c.strip().split(" ")[0] for c in AUDIT_SCHEMA.split(",")]


class AuditLog:
    """Audit records under ``root``, optionally on top of an existing history table."""

    def __init__(self, spark: SparkSession, root: str, history: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = history
        self.claims = f"{self.root}-ids"

    def path(self, run_id: int) -> str:
        """The folder of a run's record, or records."""
        return f"{self.root}/run_id={int(run_id)}"

    def check_new_run(self, run_id: int, run: str) -> None:
        """Claim ``run_id`` for the run described by ``run``.

        The same run may claim its id again, to continue after a stop; an id
        that the existing history or another run holds is refused.
        """
        if self.history is not None and self.history.where(F.col("id") == F.lit(int(run_id))).limit(1).count():
            raise ValueError(f"run id {run_id} is already recorded in the audit history")
        workdir.write_new_text(self.spark, f"{self.claims}/{int(run_id)}", "")
        claim = f"{self.claims}/{int(run_id)}.run"
        if not workdir.write_new_text(self.spark, claim, run) and workdir.read_text(self.spark, claim) != run:
            raise ValueError(f"run id {run_id} is taken by another run")

    def append(self, record: DataFrame, run_id: int) -> None:
        """Store the record of ``run_id``, replacing an earlier attempt of the same run."""
        rows = record.select(*AUDIT_COLUMNS)
        rows.coalesce(1).write.mode("overwrite").parquet(self.path(run_id))

    def appended(self) -> DataFrame:
        """Records written through this log."""
        if not workdir.path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        return self.spark.read.parquet(self.root).select(*AUDIT_COLUMNS)

    def read(self) -> DataFrame:
        """The whole history: the existing table plus appended records."""
        new = self.appended()
        if self.history is None:
            return new
        return self.history.select(*AUDIT_COLUMNS).unionByName(new)

    def record(self, run_id: int) -> DataFrame:
        """The stored record(s) of one run."""
        return self.read().where(F.col("id") == F.lit(int(run_id)))

    def next_id(self, n: int = 1) -> int:
        """The first of ``n`` ids above all recorded ones (from 1 for an empty history) that no other caller gets.

        A claim is a file named by its first id that holds its last one.
        """
        top = self.read().agg(F.max("id").alias("m")).first()["m"]
        first = int(top or 0) + 1
        while not workdir.write_new_text(self.spark, f"{self.claims}/{first}", str(first + n - 1)):
            first = int(workdir.read_text(self.spark, f"{self.claims}/{first}") or first) + 1
        return first
