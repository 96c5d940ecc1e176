"""Pair the lines of a diff: which copy line a source line became, and the fields that changed.

Lines are never compared pair by pair as long as at most two fields may differ.  A line gets one
key for each set of fields left out, so two lines share a key exactly when they differ only in
those fields.  Each key keeps its least copy line, so a million alike lines cost no more
than a million others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from parity import workdir
from parity.functions.render import FIELD_SEP

# Two ways to write NULL; fields that hold one of them are equal.
NULL_TEXTS = ["null", "\\N"]
# One field in so many may differ between similar lines.
FIELDS_PER_CHANGE = 6
# Most fields that are left out of keys; lines that may differ in more are compared in pairs.
MOST_LEFT_OUT = 2


def _fields(line: str) -> Column:
    return F.transform(F.split(line, FIELD_SEP, -1), lambda f: F.when(f.isin(NULL_TEXTS), NULL_TEXTS[0]).otherwise(f))


def _field_hashes(seed: int) -> Column:
    """One number per field; it depends on the field's text and place and on the number of fields."""
    return F.transform("fields", lambda f, i: F.xxhash64(F.lit(seed), F.size("fields"), i, f))


def _joint(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _keys_without_fields(allowed: Column) -> Column:
    """``left_out, k1, k2`` for every set of at most ``allowed`` (0 to 2) fields."""
    last = F.size("fields") - 1
    nothing = F.lit(-1)

    def key(first: Column, second: Column) -> Column:
        # Joining a number a second time takes it out again.
        rest = lambda n: F.col(f"joint{n}").bitwiseXOR(F.coalesce(F.get(f"hashes{n}", first), F.lit(0))).bitwiseXOR(F.coalesce(F.get(f"hashes{n}", second), F.lit(0)))
        return F.struct(((first >= 0).cast("int") + (second >= 0).cast("int")).alias("left_out"), rest(1).alias("k1"), rest(2).alias("k2"))

    firsts = F.sequence(nothing, F.when(allowed > 1, last - 1).otherwise(nothing))
    seconds = lambda first: F.sequence(F.when(first < 0, nothing).otherwise(first + 1), F.when(allowed > 0, last).otherwise(nothing))
    return F.flatten(F.transform(firsts, lambda first: F.transform(seconds(first), lambda second: key(first, second))))


def _nearest_by_keys(lines: DataFrame) -> DataFrame:
    """``source, best`` for lines that may differ in at most ``MOST_LEFT_OUT`` fields."""
    hashed = (lines.where(F.col("allowed") <= MOST_LEFT_OUT)
              .select("side", "number", "fields", "allowed", _field_hashes(1).alias("hashes1"), _field_hashes(2).alias("hashes2"))
              .withColumn("joint1", _joint(F.col("hashes1"))).withColumn("joint2", _joint(F.col("hashes2"))))
    keyed = hashed.select("side", "number", F.explode(_keys_without_fields(F.col("allowed"))).alias("key")).select("side", "number", "key.*")
    least = keyed.where("side = 2").groupBy("k1", "k2").agg(F.min("number").alias("copy"))
    return (keyed.where("side = 1").join(least, ["k1", "k2"]).groupBy(F.col("number").alias("source"))
            .agg(F.min(F.struct(F.col("left_out").alias("changes"), "copy")).alias("best")))


def _nearest_by_parts(lines: DataFrame) -> DataFrame:
    """``source, best`` for wider lines.

    Cut into two parts more than fields may differ, similar lines agree in two parts; lines
    that do are compared field by field.
    """
    parts = F.col("allowed") + 2
    part_of = lambda i: F.floor(i * parts / F.size("fields"))
    texts = lambda p: F.filter("fields", lambda f, i: part_of(i) == p)
    pairs = F.flatten(F.transform(F.sequence(F.lit(0), parts - 2), lambda p: F.transform(
        F.sequence(p + 1, parts - 1), lambda q: F.struct(
            *[F.xxhash64(F.lit(seed), F.size("fields"), p, q, texts(p), texts(q)).alias(f"k{seed}") for seed in (1, 2)]))))
    wide = lines.where(F.col("allowed") > MOST_LEFT_OUT)
    keyed = wide.select("side", "number", F.explode(pairs).alias("key")).select("side", "number", "key.*")
    side = lambda df, n, name: df.where(F.col("side") == n).withColumnRenamed("number", name).drop("side")
    met = side(keyed, 1, "source").join(side(keyed, 2, "copy"), ["k1", "k2"]).select("source", "copy").distinct()
    compared = (met.join(side(wide, 1, "source").select("source", "allowed", F.col("fields").alias("old")), "source")
                .join(side(wide, 2, "copy").select("copy", F.col("fields").alias("new")), "copy"))
    changes = F.size(F.filter(F.zip_with("old", "new", lambda a, b: ~a.eqNullSafe(b)), lambda differs: differs))
    return (compared.where(F.size("old") == F.size("new")).withColumn("changes", changes).where("changes <= allowed")
            .groupBy("source").agg(F.min(F.struct("changes", "copy")).alias("best")))


def pair_changed_lines(diff: DataFrame) -> DataFrame:
    """``source_line, copy_line, changed_fields`` for source lines of a diff that are similar to a copy line.

    ``diff`` holds distinct lines with their ``side`` (1 source, 2 copy).  Similar lines have
    equally many fields, and at most one in ``FIELDS_PER_CHANGE`` differs.  The copy line with the
    fewest differing fields is taken, on a tie the least one.  ``changed_fields`` numbers
    fields from 1.  Lines without a similar one are left out.
    """
    # Numbers follow the order of the lines, so the least number stands for the least line.
    ordered = diff.select("line", "side").orderBy("line", "side").withColumn("number", F.monotonically_increasing_id())
    numbered = workdir.cut_lineage(ordered)
    lines = numbered.select("side", "number", _fields("line").alias("fields")).withColumn("allowed", F.floor(F.size("fields") / FIELDS_PER_CHANGE).cast("int"))
    nearest = _nearest_by_keys(lines).unionByName(_nearest_by_parts(lines)).select("source", "best.copy")
    paired = (nearest.join(numbered.select(F.col("number").alias("source"), F.col("line").alias("source_line")), "source")
              .join(numbered.select(F.col("number").alias("copy"), F.col("line").alias("copy_line")), "copy"))
    old, new = _fields("source_line"), _fields("copy_line")
    numbers = F.transform(F.arrays_zip(old.alias("old"), new.alias("new")), lambda f, i: F.when(f["old"] != f["new"], i + 1))
    return paired.select("source_line", "copy_line", F.filter(numbers, lambda n: n.isNotNull()).alias("changed_fields"))
