"""Changed lines, lost types and slices with many defects, against SQL and plain Python versions."""

import random

import pytest

from parity.operators import line_changes
from parity.operators.slices import defect_slices
from parity.operators.typed_text import fits_type
from parity.plans import all_tables, all_tables_sql, deliveries, deliveries_sql, lines
from pyspark.sql import functions as F
from tests.conftest import scale_folder
from tests.oracle import assert_same_rows, rows_of, sql_rows

SEP = "\u0001"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
@pytest.mark.parametrize("job, sql", [(deliveries.explain_differences, deliveries_sql.EXPLAIN_DIFFERENCES_SQL),
                                      (all_tables.find_type_losses, all_tables_sql.FIND_TYPE_LOSSES_SQL)])
def test_matches_reference_sql(spark, folder, job, sql):
    folder = scale_folder(folder)
    assert_same_rows(rows_of(job(spark, folder)), sql_rows(folder, sql))


def changes(diff):
    """Every source line against every copy line."""
    fields = lambda line: ["null" if f == "\\N" else f for f in line.split(SEP)]
    copies = [(line, fields(line)) for line, side in diff if side == 2]
    for line, side in diff:
        if side == 1:
            old, near = fields(line), []
            for other, new in copies:
                if len(old) == len(new):
                    differing = tuple(i for i, (a, b) in enumerate(zip(old, new), 1) if a != b)
                    if 6 * len(differing) <= len(old):
                        near.append((len(differing), other.encode(), other, differing))
            if near:
                yield (line, *min(near)[2:])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changed_lines_of_exports(spark, folder):
    folder = scale_folder(folder)
    diff = [(r.line, r.side) for r in lines.line_diff(*lines._sides(spark, folder)).collect()]
    expected = list(changes(diff))
    assert expected
    assert_same_rows(rows_of(lines.pair_changed_lines(spark, folder)), expected)


def test_changed_lines_of_any_width(spark):
    """Made-up lines of 1 to 30 fields with few values, so that many are similar and ties are common."""
    pick = random.Random(5)
    made = {}
    for width in (1, 2, 5, 6, 7, 12, 13, 17, 18, 19, 24, 30):
        base = [pick.choice(["a", "b", "", "null", "\\N", "é", "\U0001F600", "\uFFFD"]) for _ in range(width)]
        for _ in range(40):
            line = list(base)
            for _ in range(pick.randrange(width // 6 + 3)):
                line[pick.randrange(width)] = pick.choice(["a", "b", "null", "\\N", "\U0001F600", "\uFFFD"])
            made.setdefault(SEP.join(line), pick.choice([1, 2]))
    diff = list(made.items())
    got = line_changes.pair_changed_lines(spark.createDataFrame(diff, "line string, side int"))
    assert_same_rows(rows_of(got), list(changes(diff)))


def test_no_changed_lines_without_a_diff(spark):
    assert line_changes.pair_changed_lines(spark.createDataFrame([], "line string, side int")).count() == 0


@pytest.mark.parametrize("data_type, good, bad", [
    ("tinyint", ["127", "-128", "-0", "0000000000000000000000000007"], ["128", "-129", "+1", "1.0", " 1", "", "1\n", "null"]),
    ("int", ["2147483647"], ["2147483648", "1e3"]),
    ("bigint", ["9223372036854775807", "-9223372036854775808"], ["9223372036854775808", "\u0661"]),
    ("decimal(5,2)", ["999.99", "-000123.4", "0", "5.00"], ["1000", "1.234", "1.", ".5", "-", "1,5", "1.000"]),
    ("decimal(2,2)", ["0.12", "0"], ["1.12"]),
    ("timestamp", ["2024-02-29 23:59:59", "2024-01-01 00:00:00.123456789"],
     ["2023-02-29 00:00:00", "2024-01-01", "2024-01-01 24:00:00", "2024-01-01 00:00:00.", "2024-01-01T00:00:00", "0"]),
    ("string", ["", "anything"], []),
])
def test_what_fits_a_type(spark, data_type, good, bad):
    cells = spark.createDataFrame([(c, data_type) for c in good + bad], "cell string, type string")
    found = dict(cells.select("cell", fits_type(F.col("cell"), F.col("type"))).collect())
    assert found == dict.fromkeys(good, True) | dict.fromkeys(bad, False)


def test_slices_without_defects_or_rows(spark):
    rows = spark.range(200).select((F.col("id") % 2).alias("a"), F.lit(None).cast("string").alias("b"), F.lit(False).alias("bad"))
    assert defect_slices(rows, ["a", "b"], "bad").count() == 0
    assert defect_slices(rows.limit(0), ["a", "b"], "bad").count() == 0


def test_slice_of_nulls_and_of_a_pair(spark):
    """All defects have a = 1 and no b; half of each value's rows are fine."""
    rows = spark.range(800).select(
        (F.col("id") % 2).alias("a"), F.when(F.col("id") % 4 < 2, "x").alias("b"), (F.col("id") % 4 == 3).alias("bad"))
    assert set(rows_of(defect_slices(rows, ["a", "b"], "bad"))) == {
        ("a", "1", None, None, 400, 200), ("b", None, None, None, 400, 200), ("a", "1", "b", None, 200, 200)}
