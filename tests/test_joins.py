"""Key sets are broadcast only within their bounds of rows and bytes."""

from pyspark.sql import functions as F

from parity.functions.joins import small_side


def is_broadcast(df):
    return "ResolvedHint (strategy=broadcast)" in df._jdf.queryExecution().analyzed().toString()


def test_small_key_sets_are_broadcast(spark):
    keys = spark.range(10).select(F.struct("id").alias("_k"))
    assert is_broadcast(small_side(keys))
    assert is_broadcast(small_side(keys.where("false")))
    assert is_broadcast(small_side(keys, known_rows=10))


def test_many_or_wide_keys_are_not_broadcast(spark):
    keys = spark.range(10).select(F.struct(F.repeat(F.lit("ü"), 500).alias("name"), "id").alias("_k"))
    assert not is_broadcast(small_side(keys, max_rows=9))
    assert not is_broadcast(small_side(keys, max_rows=9, known_rows=10))
    assert not is_broadcast(small_side(keys, max_bytes=9_999))
    assert is_broadcast(small_side(keys, max_bytes=12_000))


def test_null_keys_count_as_rows(spark):
    keys = spark.range(3).select(F.lit(None).cast("string").alias("name"))
    assert is_broadcast(small_side(keys, max_rows=3))
    assert not is_broadcast(small_side(keys, max_rows=2))
