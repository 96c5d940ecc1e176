"""Raw delimited files: parsing rules, quarantine and the keyed file comparison."""

import os

from pyspark.sql import types as T

SEP = "\u0001"


def write_lines(folder, name, lines, newline="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(newline.join(lines) + newline)


def test_export_replaces_the_folder(spark, scratch):
    from parity.sinks.delimited import export_delimited, read_export

    first = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    second = spark.createDataFrame([(3, "c")], "id bigint, v string")
    export_delimited(first, f"{scratch}/out")
    export_delimited(second, f"{scratch}/out")
    assert [tuple(r) for r in read_export(spark, f"{scratch}/out", second.schema).collect()] == [(3, "c")]
