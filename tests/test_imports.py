"""Landing a source split by key range, finding the copy by name, exporting with a null token."""
from parity.sinks.delimited import export_delimited, read_export
from parity.sources.tables import read_replica, replica_name


def test_replica_found_under_a_base_path(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    name = replica_name("wh", "10.1.2.3", "core", "t")
    assert name == "wh__10_1_2_3__core__t"
    df.write.parquet(f"{scratch}/{name}")
    assert read_replica(spark, "10.1.2.3", "core", "t", "wh", base_path=scratch).collect() == df.collect()


def test_value_equal_to_the_null_token_is_the_only_loss(spark, scratch):
    # Made-up rows: one text value is exactly the null token.
    df = spark.createDataFrame([(1, "\\N", " x "), (2, "", None), (3, "a\nb", "q\"r")], "id bigint, a string, b string")
    export_delimited(df, f"{scratch}/exp")
    back = {r.id: (r.a, r.b) for r in read_export(spark, f"{scratch}/exp", df.schema).collect()}
    assert back == {1: (None, " x "), 2: ("", None), 3: ("a\nb", "q\"r")}
