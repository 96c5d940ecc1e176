"""Schema gate cases: order, case, missing columns and key markers."""

from parity.operators import schema

COLS = "instance_name string, schema_name string, table_name string, side int, position int, " \
       "column_name string, column_key string, data_type string"


def catalog(spark, dst_cols, dst_keys=("id",)):
    rows = [("i", "s", "t", 1, p, c, "PRI" if c == "id" else "", "varchar") for p, c in enumerate(["id", "a", "b"], 1)]
    rows += [("i", "s", "t", 2, p, c, "primary key" if c in dst_keys else None, "string")
             for p, c in enumerate(dst_cols, 1)]
    return spark.createDataFrame(rows, COLS)


def outcome(spark, dst_cols, dst_keys=("id",)):
    return schema.gate(catalog(spark, dst_cols, dst_keys), "i", "s", "t")


def test_same_names_pass(spark):
    assert outcome(spark, ["id", "a", "b"]) == (True, None)


def test_reordered_fails(spark):
    ok, comment = outcome(spark, ["id", "b", "a"])
    assert not ok and comment == "id\u0001a\u0001b\r\nid\u0001b\u0001a"


def test_case_and_missing_and_added_fail(spark):
    assert not outcome(spark, ["id", "A", "b"])[0]
    assert not outcome(spark, ["id", "a"])[0]
    assert not outcome(spark, ["id", "a", "b", "c"])[0]


def test_other_key_fails_with_equal_names(spark):
    ok, comment = outcome(spark, ["id", "a", "b"], dst_keys=("a",))
    src, dst = comment.split("\r\n")
    assert not ok and src == dst


def test_capitalised_marker_is_not_a_key(spark):
    df = catalog(spark, ["id", "a", "b"]).replace("primary key", "Primary Key")
    assert not schema.gate(df, "i", "s", "t")[0]


def test_no_copy_rows_fail_with_empty_copy_list(spark):
    rows = [("i", "s", "t", 1, 1, "id", "PRI", "bigint")]
    ok, comment = schema.gate(spark.createDataFrame(rows, COLS), "i", "s", "t")
    assert not ok and comment == "id\r\n"


def test_catalogs_built_from_schemas_pass_the_gate(spark):
    from pyspark.sql import types as T
    from parity.sources import catalog as cat

    df = spark.createDataFrame([(1, "a")], "id bigint, name string")
    src = cat.catalog_from_schema(spark, df.schema, "i", "s", "t", 1, ["id"])
    df.createOrReplaceTempView("copy_of_t")
    dst = cat.catalog_from_metastore(spark, "copy_of_t", "i", "s", "t")
    assert not schema.gate(src.unionByName(dst), "i", "s", "t")[0]  # the view has no key comment
    commented = T.StructType([T.StructField("id", T.LongType(), metadata={"comment": "primary key"}),
                              T.StructField("name", T.StringType())])
    dst2 = cat.catalog_from_schema(spark, commented, "i", "s", "t", 2, [])
    assert schema.gate(src.unionByName(dst2), "i", "s", "t") == (True, None)


def test_key_columns_follow_position_order(spark):
    rows = [("i", "s", "t", 1, 2, "k2", "PRI", "int"), ("i", "s", "t", 1, 1, "k1", "PRI", "int"),
            ("i", "s", "t", 1, 3, "v", "", "int"), ("i", "s", "u", 1, 1, "v", "", "int")]
    df = spark.createDataFrame(rows, COLS)
    assert schema.key_columns(df, "i", "s", "t") == ["k1", "k2"]
    assert schema.key_columns(df, "i", "s", "u") == []
