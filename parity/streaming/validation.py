"""Validate raw export lines as they arrive: records to a table, bad lines to a quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parity.sources import delimited as raw
from parity.streaming.control import StopRequested


def validate_export_stream(lines_stream: DataFrame, schema: T.StructType, null_tokens: Sequence[str],
                           out_root: str, checkpoint: str, stop_after_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Parse each micro-batch; write valid records and quarantined lines per batch id.

    Each batch overwrites its own ``batch=<id>`` folder in both sinks, so a
    replayed batch replaces its earlier partial output (exactly once).
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = raw.parse_lines(batch, schema, null_tokens).persist()
        raw.valid_rows(parsed, schema).write.mode("overwrite").parquet(f"{out_root}/valid/batch={batch_id}")
        raw.quarantined(parsed).write.mode("overwrite").parquet(f"{out_root}/quarantine/batch={batch_id}")
        parsed.unpersist()
        if stop_after_batch is not None and batch_id >= stop_after_batch:
            raise StopRequested(f"stopped after micro-batch {batch_id}")

    writer = lines_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_valid(spark: SparkSession, out_root: str, schema: T.StructType) -> DataFrame:
    """All valid records written so far."""
    return spark.read.parquet(f"{out_root}/valid").select("file_name", "line_no", *[f.name for f in schema.fields])
