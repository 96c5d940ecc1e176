"""A second verification compares only changed ranges and still reports what a complete one does."""

from pyspark.sql import functions as F

from parity.operators.compare import compare
from parity.operators.reverify import verify_ranges
from tests.oracle import assert_same_rows, rows_of


def complete(src, dst):
    return rows_of(compare(src, dst, ["id"]).where("status <> 'match'").select("id", "status"))


def test_only_changed_ranges_are_compared_again(spark, scratch):
    src = spark.range(-5000, 5000).select("id", F.concat(F.lit("v"), F.col("id") % 7).alias("v"))
    damaged = F.when(F.col("id") % 500 == 3, "other").when(F.col("id") % 900 == 1, None).otherwise(F.col("v")).alias("v")
    extra = spark.createDataFrame([(None, "n"), (None, "n"), (20_000, "x"), (-90_000, None)], "id long, v string")
    first = src.where("id % 1000 <> 5").select("id", damaged).unionByName(extra)
    # Repairs, new damage, a lost row, and a row that now comes twice.
    second = (first.where("id is null or id not between 100 and 300 and id <> 20000").unionByName(src.where("id between 100 and 300 and id <> 200"))
              .unionByName(src.where("id = -4000")))
    summary = lambda name: spark.read.parquet(f"{scratch}/{name}/summary").first()
    assert_same_rows(rows_of(verify_ranges(src, first, "id", f"{scratch}/1", range_rows=100)), complete(src, first))
    assert summary("1")["compared_ranges"] == summary("1")["ranges"] > 100
    assert_same_rows(rows_of(verify_ranges(src, second, "id", f"{scratch}/2", f"{scratch}/1")), complete(src, second))
    assert summary("2")["compared_ranges"] == 3
    assert_same_rows(rows_of(verify_ranges(src, second, "id", f"{scratch}/3", f"{scratch}/2")), complete(src, second))
    assert summary("3")["compared_ranges"] == 0


def test_empty_tables(spark, scratch):
    empty, one = (spark.createDataFrame(rows, "id long, v string") for rows in ([], [(1, "a")]))
    assert verify_ranges(empty, empty, "id", f"{scratch}/1").count() == 0
    assert rows_of(verify_ranges(empty, one, "id", f"{scratch}/2", f"{scratch}/1")) == [(1, "dest_only")]
