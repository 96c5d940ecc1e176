"""A keyed table stored in hash buckets, updated in place bucket by bucket.

The table is parquet partitioned by ``_bucket = pmod(xxhash64(key), buckets)``.
An upsert rewrites only the buckets its keys fall into (dynamic partition
overwrite), so an update (a streaming micro-batch, a repair merge) costs in
proportion to the keys it touches, not to the whole table.  Every rewritten
bucket also gets one placeholder row, so a bucket whose last key disappears
is still replaced.

Upserts are idempotent: the new rows of a key depend only on the update
itself, so replaying an update after a failure rewrites its buckets to the
same content even if some of them were already written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from parity import workdir

DEFAULT_BUCKETS = 32
# Rows per bucket aimed at when the bucket count is derived from the data.
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 10_000
# Parts of a bucket whose keys meet in one task of an upsert.
PARTS_PER_BUCKET = 4


def buckets_for_rows(rows: int) -> int:
    """A bucket count giving about ``ROWS_PER_BUCKET`` rows per bucket (1 to ``MAX_BUCKETS``)."""
    return max(1, min(MAX_BUCKETS, -(-rows // ROWS_PER_BUCKET)))


class BucketedTable:
    """Keyed rows under ``root``, partitioned into hash buckets of the key."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int = DEFAULT_BUCKETS):
        """``buckets`` applies to a new table; an initialised table keeps the count it was built with."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets
        if workdir.is_complete_output(spark, self._ready_marker):
            self.buckets = int(spark.read.parquet(self._ready_marker).first()["buckets"])

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def touched_buckets(self, rows: DataFrame) -> list[int]:
        """Bucket numbers of the keys in ``rows`` (at most ``buckets`` values)."""
        return [r["_b"] for r in rows.select(self.bucket().alias("_b")).distinct().collect()]

    def materialise_by_bucket(self, df: DataFrame, path: str) -> DataFrame:
        """Store ``df`` (keyed like this table) in the same buckets, unless already stored.

        Readers then fetch only the buckets a micro-batch touches.
        """
        if not workdir.is_complete_output(self.spark, path):
            (df.withColumn("_bucket", self.bucket()).repartition("_bucket").write.mode("overwrite")
             .partitionBy("_bucket").parquet(path))
        return self.spark.read.parquet(path)

    def _placeholders(self, buckets: DataFrame, columns: list[str], schema) -> DataFrame:
        cols = [F.lit(None).cast(schema[c].dataType).alias(c) for c in columns]
        return buckets.select(*cols, F.lit(False).alias("_live"), "_bucket")

    def _write(self, rows: DataFrame) -> None:
        # One writer task per bucket: one file per bucket instead of one per task and bucket.
        (rows.repartition("_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_bucket").parquet(self.root))

    @property
    def _ready_marker(self) -> str:
        return f"{self.root}-ready"

    def initialise(self, initial: DataFrame) -> None:
        """Write the starting rows unless the table was already initialised (a restart).

        A separate marker records that initialisation finished; bucket
        rewrites do not leave a marker at the table root, so the root alone
        cannot tell a finished table from an interrupted first write.
        """
        if workdir.is_complete_output(self.spark, self._ready_marker):
            return
        cols = initial.columns
        all_buckets = self.spark.range(self.buckets).select(F.col("id").cast("int").alias("_bucket"))
        rows = initial.select(*cols, F.lit(True).alias("_live"), self.bucket().alias("_bucket"))
        self._write(rows.unionByName(self._placeholders(all_buckets, cols, initial.schema)))
        self.spark.createDataFrame([(self.buckets,)], "buckets int").write.mode("overwrite").parquet(self._ready_marker)

    def current(self) -> DataFrame:
        """The live rows of the table."""
        df = self.spark.read.parquet(self.root)
        return df.where(F.col("_live")).drop("_live", "_bucket")

    def upsert(self, updates: DataFrame, touched: list[int] | None = None) -> None:
        """Replace the rows of the updated keys; keys whose update has ``_keep`` false are removed.

        Only the touched buckets are read and rewritten (``touched``, when the
        caller already knows them, saves a pass over the updates).  Their new
        content is checkpointed first, because it is computed from the files
        that the write replaces.
        """
        updates = updates.withColumn("_bucket", self.bucket())
        if touched is None:
            touched = [r["_bucket"] for r in updates.select("_bucket").distinct().collect()]
        if not touched:
            return
        base = self.spark.read.parquet(self.root).where(F.col("_bucket").isin(touched) & F.col("_live"))
        cols = [c for c in base.columns if c not in ("_live", "_bucket")]
        # Keys are narrow and compress well, so parts sized by their bytes would hold too many rows.
        parts = PARTS_PER_BUCKET * len(touched)
        changed = updates.select(F.struct(*self.keys).alias("_k")).repartition(parts, "_k").distinct()
        unchanged = base.withColumn("_k", F.struct(*self.keys)).repartition(parts, "_k").join(changed, "_k", "left_anti").drop("_k")
        fresh = updates.where(F.col("_keep")).select(*cols, F.lit(True).alias("_live"), "_bucket")
        marks = self._placeholders(self.spark.createDataFrame([(b,) for b in touched], "_bucket int"), cols, base.schema)
        new = workdir.cut_lineage(unchanged.select(*cols, "_live", "_bucket").unionByName(fresh).unionByName(marks))
        self._write(new)
