"""Streaming jobs survive a failure after a batch's output was written, then a restart."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from parity import workdir
from parity.operators import compare as cmp, lines as line_ops
from parity.plans import workspace as ws
from parity.sinks.bucketed import BucketedTable
from parity.sources.lines import lines_of
from parity.streaming import keyed
from tests.conftest import scale_folder
from tests.oracle import assert_same_rows, rows_of


def _split_into_files(df, path, n=4):
    df.repartition(n).write.parquet(path)
    return df.sparkSession.read.parquet(path).schema


def _stream(spark, path, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def _crash_then_restart(start):
    q, table = start(stop_after_batch=1)
    with pytest.raises(StreamingQueryException):
        q.awaitTermination()
    q, table = start(stop_after_batch=None)
    q.awaitTermination()
    return table


def test_verify_copy_restart_counts_each_row_once(spark, scratch):
    folder = scale_folder("sf0.001")
    src, dst = ws.source(spark, folder), ws.copy(spark, folder)
    schema = _split_into_files(dst, f"{scratch}/in")

    def start(stop_after_batch):
        return keyed.verify_copy_stream(src, _stream(spark, f"{scratch}/in", schema), ws.KEYS, f"{scratch}/out",
                                        f"{scratch}/ckpt", stop_after_batch=stop_after_batch)

    table = _crash_then_restart(start)
    assert_same_rows(rows_of(table.current()), rows_of(cmp.compare_rows(src, dst, ws.KEYS)), "verify restart")


def test_count_by_branch_restart(spark, scratch):
    folder = scale_folder("sf0.001")
    src, dst = ws.source(spark, folder), ws.copy(spark, folder)
    schema = _split_into_files(dst, f"{scratch}/in")

    def start(stop_after_batch):
        return keyed.count_by_value_stream(src, _stream(spark, f"{scratch}/in", schema), "nam1", "branch",
                                           f"{scratch}/out", f"{scratch}/ckpt", stop_after_batch=stop_after_batch)

    table = _crash_then_restart(start)
    from parity.operators.breakdown import count_compare_by_value
    assert_same_rows(rows_of(table.current().select("branch", "src_rows", "dst_rows", "count_equal")),
                     rows_of(count_compare_by_value(src, dst, "nam1", "branch")), "branch restart")


def test_line_diff_restart(spark, scratch):
    folder = scale_folder("sf0.001")
    src, dst = ws.lines_source(spark, folder), ws.lines_copy(spark, folder)
    schema = _split_into_files(dst, f"{scratch}/in")

    def start(stop_after_batch):
        return keyed.line_diff_stream(src, _stream(spark, f"{scratch}/in", schema), f"{scratch}/out",
                                      f"{scratch}/ckpt", stop_after_batch=stop_after_batch, buckets=5)

    table = _crash_then_restart(start)
    expected = line_ops.diff_lines(line_ops.line_counts(lines_of(src), lines_of(dst)))
    assert_same_rows(rows_of(keyed.with_side(table.current())), rows_of(expected), "line restart")


def test_upsert_deals_narrow_keys_to_several_tasks(spark, scratch, monkeypatch):
    """Keys take few bytes, so tasks sized by bytes alone would each sort very many of them."""
    largest, cut = [], workdir.cut_lineage

    def measured(df):
        done = cut(df)
        largest.append(done.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return done

    monkeypatch.setattr(workdir, "cut_lineage", measured)
    table = BucketedTable(spark, f"{scratch}/table", ["id"], buckets=4)
    table.initialise(spark.range(20_000).withColumn("n", F.lit(0)))
    table.upsert(spark.range(0, 20_000, 2, numPartitions=16).withColumn("n", F.lit(1)).withColumn("_keep", F.lit(True)))
    assert table.current().groupBy("n").count().orderBy("n").collect() == [(0, 10_000), (1, 10_000)]
    assert largest[0] < 2_000
