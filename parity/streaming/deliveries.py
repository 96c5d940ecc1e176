"""Verify the deliveries of a copy as they arrive.

Two queries read the stream.  One compares each row with the source.  The other
reads keys alone and remembers in the state store which deliveries held a key.
Both write what a micro-batch adds to the figures of its deliveries into a folder of
its own, which a replay overwrites; the figures are sums over these folders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from parity.functions.joins import restrict_to_keys, small_side


def check_rows(src: DataFrame, rows: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """Per delivery ``number``: its rows, and how many equal the source, differ from it, or have a key it lacks.

    Only source rows with a key of ``rows`` enter the join.
    """
    row = F.struct(*src.columns)
    asked = rows.select(F.struct(*keys).alias("_k"))
    known = restrict_to_keys(src, small_side(asked.distinct()), list(keys)).groupBy(F.struct(*keys).alias("_k")).agg(F.max(row).alias("source"))
    joined = rows.select(number, F.struct(*keys).alias("_k"), row.alias("copy")).join(known, "_k", "left")
    unknown, equal = F.col("source").isNull(), F.col("source") == F.col("copy")
    return joined.groupBy(number).agg(
        F.count("*").alias("delivered_rows"), F.count_if(~unknown & equal).alias("match_rows"),
        F.count_if(~unknown & ~equal).alias("changed_rows"), F.count_if(unknown).alias("unknown_rows"))


def newly_resent(arriving: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """``number``, one row for each key and delivery that a micro-batch shows to resend the key.

    All deliveries of a key but the least one resend it.  The state store keeps the deliveries of
    each key with the time of the micro-batch that brought them, which a replay keeps;
    so those of earlier micro-batches are told from new ones.
    """
    sent = arriving.select(*keys, F.struct(F.col(number).cast("long").alias("number"), F.current_timestamp().alias("at")).alias("sent"))
    seen = sent.groupBy(*keys).agg(F.collect_set("sent").alias("seen")).withColumn("now", F.current_timestamp())
    numbers = lambda held: F.sort_array(F.array_distinct(F.transform(held, lambda s: s["number"])))
    resending = lambda held: F.slice(numbers(held), 2, F.size(held))
    earlier = F.filter("seen", lambda s: s["at"] != F.col("now"))
    return seen.select(F.explode(F.array_except(resending(F.col("seen")), resending(earlier))).alias(number))


def verify_deliveries(src: DataFrame, arriving: DataFrame, keys: Sequence[str], number: str, out: str) -> list[StreamingQuery]:
    """Start both queries on the stream ``arriving``; they end once they have read what is there.

    Started again with the same ``out`` folder, they go on where they stopped.  The
    order of deliveries and their division into micro-batches don't matter.
    """
    def start(stream: DataFrame, name: str, figures: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
        def write(batch: DataFrame, batch_id: int) -> None:
            figures(batch).write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")

        writer = stream.writeStream.outputMode("update").option("checkpointLocation", f"{out}/{name}-checkpoint")
        return writer.foreachBatch(write).trigger(availableNow=True).start()

    return [start(arriving, "rows", lambda batch: check_rows(src, batch, keys, number)),
            start(newly_resent(arriving, keys, number), "keys", lambda batch: batch.groupBy(number).agg(F.count("*").alias("resent_keys")))]


def delivery_figures(spark: SparkSession, out: str, number: str) -> DataFrame:
    """One row per delivery that has arrived: the counts of :func:`check_rows` and ``resent_keys``."""
    counts = ["delivered_rows", "match_rows", "changed_rows", "unknown_rows"]
    rows = spark.read.parquet(f"{out}/rows").groupBy(number).agg(*[F.sum(c).alias(c) for c in counts])
    resent = spark.read.parquet(f"{out}/keys").groupBy(number).agg(F.sum("resent_keys").alias("resent_keys"))
    return rows.join(resent, number, "left").fillna(0, ["resent_keys"])
