"""Streaming jobs over a workspace: the copy's tables are read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parity import workdir
from parity.plans import workspace as ws
from parity.plans.exports import EXPORT_SCHEMA
from parity.sources.tables import table_path
from parity.streaming import keyed, validation


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Stream the files of table ``name`` in arrival (modification time) order.

    Each micro-batch takes up to ``max_files_per_trigger`` new files, so a
    copy landing as thousands of files is processed in a bounded number of
    batches, each large enough to amortise its fixed cost.  The table may be
    a folder of part files or a single file.
    """
    path = table_path(folder, name)
    stream = (spark.readStream.schema(spark.read.parquet(path).schema)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if workdir.is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _finish(query) -> None:
    query.awaitTermination()


def streaming_verify_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Per-key comparison kept current while the copy streams in; the final result."""
    root = workdir.new_run_folder(spark, "stream-verify")
    q, table = keyed.verify_copy_stream(ws.source(spark, folder), table_stream(spark, folder, ws.COPY), ws.KEYS,
                                        root, f"{root}/checkpoint")
    _finish(q)
    return table.current()


def streaming_count_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-branch row counts of the arriving copy next to the source's."""
    root = workdir.new_run_folder(spark, "stream-branch")
    q, table = keyed.count_by_value_stream(ws.source(spark, folder), table_stream(spark, folder, ws.COPY),
                                           "nam1", "branch", root, f"{root}/checkpoint")
    _finish(q)
    return table.current()


def streaming_line_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Line diff kept current while the copy's lines stream in."""
    root = workdir.new_run_folder(spark, "stream-lines")
    q, table = keyed.line_diff_stream(ws.lines_source(spark, folder), table_stream(spark, folder, ws.LINES_COPY),
                                      root, f"{root}/checkpoint")
    _finish(q)
    return keyed.with_side(table.current())


def streaming_export_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records of the copy's export lines, validated as they stream in."""
    root = workdir.new_run_folder(spark, "stream-validate")
    q = validation.validate_export_stream(table_stream(spark, folder, ws.LINES_COPY), EXPORT_SCHEMA,
                                          ("null", "\\N"), root, f"{root}/checkpoint")
    _finish(q)
    return validation.read_valid(spark, root, EXPORT_SCHEMA)
