"""Streaming keyed jobs: per-key verification, per-branch counts and the line diff."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from parity import workdir
from parity.operators.compare import status_expr
from parity.sources.lines import strip_trailing_cr
from parity.sinks.bucketed import BucketedTable, buckets_for_rows
from parity.streaming.control import StopRequested


def _run(stream_agg: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str,
         stop_after_batch: int | None, available_now: bool, staging: str) -> StreamingQuery:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is the output of the stateful aggregation.  Writing it
        # once (per batch id, so a replay overwrites it) keeps the upsert's
        # several actions from recomputing the aggregation and its state.
        path = f"{staging}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        apply(batch.sparkSession.read.parquet(path), batch_id)
        workdir.remove_own_folder(batch.sparkSession, path)
        if stop_after_batch is not None and batch_id >= stop_after_batch:
            raise StopRequested(f"stopped after micro-batch {batch_id}")

    writer = (stream_agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(each_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _default_buckets(static: DataFrame) -> int:
    # Sized by the static side's rows: a parquet count reads file metadata only.
    return buckets_for_rows(static.count())


def _static_part(static: DataFrame, buckets: list[int]) -> DataFrame:
    return static.where(F.col("_bucket").isin(buckets)).drop("_bucket")


def verify_copy_stream(src: DataFrame, copy_stream: DataFrame, keys: Sequence[str], out_root: str,
                       checkpoint: str, stop_after_batch: int | None = None, available_now: bool = True,
                       buckets: int | None = None) -> tuple[StreamingQuery, BucketedTable]:
    """Keep ``(keys, status, src_n, dst_n)`` current while copy rows arrive.

    The source side is collapsed once (count and kept row per key) and
    stored under ``out_root`` in the result table's hash buckets, so each
    micro-batch reads only the source buckets its keys fall into.  The
    arriving copy is aggregated per key in the state store.  No watermark
    is set, so late rows are never dropped.
    """
    keys = list(keys)
    cols = [c for c in src.columns if c not in set(keys)]
    spark = src.sparkSession
    table = BucketedTable(spark, f"{out_root}/result", keys, buckets or _default_buckets(src))
    src_state = table.materialise_by_bucket(
        src.groupBy(*keys).agg(F.count(F.lit(1)).alias("src_n"), F.max(F.struct(*cols)).alias("src_row")),
        f"{out_root}/source_state")
    table.initialise(src_state.select(*keys, F.lit("source_only").alias("status"), "src_n",
                                      F.lit(0).cast("bigint").alias("dst_n")))
    agg = copy_stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("dst_n"), F.max(F.struct(*cols)).alias("dst_row"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = table.touched_buckets(batch)
        static = _static_part(src_state, touched)
        joined = batch.withColumn("_k", F.struct(*keys)).join(
            static.withColumn("_k", F.struct(*keys)).drop(*keys), "_k", "left").drop("_k")
        joined = joined.withColumn("src_n", F.coalesce("src_n", F.lit(0)).cast("bigint"))
        updates = joined.select(*keys, status_expr().alias("status"), "src_n", "dst_n", F.lit(True).alias("_keep"))
        table.upsert(updates, touched)

    return _run(agg, apply, checkpoint, stop_after_batch, available_now, f"{out_root}/staging"), table


def count_by_value_stream(src: DataFrame, copy_stream: DataFrame, column: str, name: str, out_root: str,
                          checkpoint: str, stop_after_batch: int | None = None, available_now: bool = True,
                          buckets: int | None = None) -> tuple[StreamingQuery, BucketedTable]:
    """Running copy row counts per value of ``column`` next to the source's counts."""
    spark = src.sparkSession
    table = BucketedTable(spark, f"{out_root}/result", [name], buckets or _default_buckets(src))
    src_counts = table.materialise_by_bucket(
        src.groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias("src_rows")), f"{out_root}/source_counts")
    table.initialise(src_counts.select(name, "src_rows", F.lit(0).cast("bigint").alias("dst_rows"),
                                       (F.col("src_rows") == 0).alias("count_equal")))
    agg = copy_stream.groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias("dst_rows"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = table.touched_buckets(batch)
        static = _static_part(src_counts, touched)
        joined = batch.withColumn("_k", F.struct(name)).join(
            static.withColumn("_k", F.struct(name)).drop(name), "_k", "left").drop("_k")
        updates = joined.select(name, F.coalesce("src_rows", F.lit(0)).cast("bigint").alias("src_rows"),
                                F.col("dst_rows").cast("bigint"), F.lit(True).alias("_keep"))
        updates = updates.withColumn("count_equal", F.col("src_rows") == F.col("dst_rows"))
        table.upsert(updates, touched)

    return _run(agg, apply, checkpoint, stop_after_batch, available_now, f"{out_root}/staging"), table


def line_diff_stream(src_lines: DataFrame, copy_lines_stream: DataFrame, out_root: str, checkpoint: str,
                     stop_after_batch: int | None = None, available_now: bool = True,
                     buckets: int | None = None) -> tuple[StreamingQuery, BucketedTable]:
    """Keep the multiset line diff current while the copy's lines arrive.

    The result holds only lines whose copy counts differ; a line whose
    counts become equal is removed from it.
    """
    spark = src_lines.sparkSession
    table = BucketedTable(spark, f"{out_root}/result", ["line"], buckets or _default_buckets(src_lines))
    src_counts = table.materialise_by_bucket(
        src_lines.select(strip_trailing_cr(F.col("line")).alias("line")).groupBy("line")
        .agg(F.count(F.lit(1)).alias("src_n")), f"{out_root}/source_counts")
    table.initialise(src_counts.select("line", "src_n", F.lit(0).cast("bigint").alias("dst_n")))
    agg = (copy_lines_stream.select(strip_trailing_cr(F.col("line")).alias("line"))
           .groupBy("line").agg(F.count(F.lit(1)).alias("dst_n")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = table.touched_buckets(batch)
        static = _static_part(src_counts, touched)
        joined = batch.join(static, "line", "left")
        updates = joined.select("line", F.coalesce("src_n", F.lit(0)).cast("bigint").alias("src_n"),
                                F.col("dst_n").cast("bigint"))
        table.upsert(updates.withColumn("_keep", F.col("src_n") != F.col("dst_n")), touched)

    return _run(agg, apply, checkpoint, stop_after_batch, available_now, f"{out_root}/staging"), table


def with_side(diff_counts: DataFrame) -> DataFrame:
    """``line, side, src_n, dst_n`` from a line-count result."""
    side = F.when(F.col("src_n") > F.col("dst_n"), F.lit(1)).otherwise(F.lit(2)).cast("int")
    return diff_counts.select("line", side.alias("side"), "src_n", "dst_n")
