"""Line diff jobs over the two stored line exports of a workspace."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from parity import workdir
from parity.operators import line_changes, lines as ops
from parity.sinks import lines as sink
from parity.sources.lines import lines_of, read_lines as read_text_lines, strip_trailing_cr
from parity.plans import workspace as ws


def _sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return lines_of(ws.lines_source(spark, folder)), lines_of(ws.lines_copy(spark, folder))


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    src, dst = _sides(spark, folder)
    return ops.line_counts(src, dst)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The copy's lines as a bag, one trailing CR removed."""
    return lines_of(ws.lines_copy(spark, folder))


def tagged_union(spark: SparkSession, folder: str) -> DataFrame:
    """Both sides' stored lines, exactly as stored, tagged 1 or 2."""
    return ops.tagged_union(ws.lines_source(spark, folder), ws.lines_copy(spark, folder))


def line_counts_per_side(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of every distinct line on each side."""
    return _counts(spark, folder)


def diff_lines_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Lines reported by the legacy pair rule (total count not two)."""
    return ops.diff_lines(_counts(spark, folder), ops.PAIR)


def pair_changed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Source lines of the line diff with the copy line they became and the fields that changed."""
    return line_changes.pair_changed_lines(line_diff(*_sides(spark, folder)))


def line_diff_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the line diff."""
    return ops.line_diff_summary(_counts(spark, folder))


def duplicate_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeated within one side."""
    return ops.duplicate_lines(_counts(spark, folder))


def approx_line_diff_count(spark: SparkSession, folder: str) -> DataFrame:
    """Fast estimate of differing and distinct lines from line fingerprints."""
    src, dst = _sides(spark, folder)
    return ops.approx_line_diff(src, dst)


def line_diff(src: DataFrame, dst: DataFrame, mode: str = ops.MULTISET) -> DataFrame:
    """Diff of two line datasets (column ``line``)."""
    return ops.diff_lines(ops.line_counts(src, dst), mode)


def compare_text_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Line diff of the two exports, written to a new folder as ``line TAB side``.

    Writing fails if ``out`` already exists.  The diff is persisted so the
    write and the returned rows come from one computation.
    """
    src, dst = _sides(spark, folder)
    diff = line_diff(src, dst).persist(StorageLevel.MEMORY_AND_DISK)
    sink.write_line_diff(diff, out or workdir.new_run_folder(spark, "line-diff"))
    return diff


def compare_text_paths(spark: SparkSession, src_path: str, dst_path: str, out: str,
                       mode: str = ops.MULTISET) -> DataFrame:
    """Line diff of two text datasets given by path, written to ``out``."""
    diff = line_diff(read_text_lines(spark, src_path), read_text_lines(spark, dst_path), mode)
    diff = diff.persist(StorageLevel.MEMORY_AND_DISK)
    sink.write_line_diff(diff, out)
    return diff


def write_line_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Write the line diff to a new folder and return the records read back."""
    out = workdir.new_run_folder(spark, "line-diff")
    src, dst = _sides(spark, folder)
    sink.write_line_diff(line_diff(src, dst), out)
    return read_text_lines(spark, out, line_sep="\n").select(F.col("line").alias("text_out"))


def unmatched_lines_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file, how many of its lines the other side lacks entirely."""
    def stripped(df: DataFrame) -> DataFrame:
        return df.select("file_name", strip_trailing_cr(F.col("line")).alias("line"))

    return ops.unmatched_lines_by_file(stripped(ws.lines_source(spark, folder)), stripped(ws.lines_copy(spark, folder)))
