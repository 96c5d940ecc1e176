"""Mix document sources to target weights by repeating and thinning documents.

Every source gets a target number of words.  A source's rate is its target over
its size; each of its documents is emitted ``floor(rate)`` times, plus once more
with the probability left over, drawn from a hash of the document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from parity.functions.joins import small_side
from parity.llm.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
# Hash seeds tried per source; the one whose draw lands nearest the target is used.
SEEDS = 32


def count_words(text: Column) -> Column:
    """Number of runs of non-white-space characters; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source, from one row per source (``source, source_size``).

    Sources in code-point order (null last) take the weights in turn, repeating.
    Targets sum to the size of the corpus.  No target exceeds ``max_repeats``
    times its source's size: the excess is shared among the others by weight.
    With ratio = cap / weight, the capped sources are the ones of the lowest
    ratios, so running sums in that order find the common level of the rest.
    The windows see one row per source, never the documents.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (sizes
            .withColumn("weight", F.get(cycle, F.pmod(turn, F.lit(len(weights)))))
            .withColumn("cap", F.col("source_size") * float(max_repeats))
            .withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onwards))
            .withColumn("level", F.min(F.when(F.col("ratio") > F.col("level"), F.struct("ratio", "level"))).over(everything)["level"])
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def _draw(seed: Column | int, doc_id: Column, size: Column) -> Column:
    """A number in [0, 1) fixed by the seed and the document."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64(seed, doc_id, size), F.lit(1 << 52)) / float(1 << 52)


def _same_source(left: DataFrame, rates: DataFrame) -> DataFrame:
    """Documents joined with their source's rate; null is a source like any other."""
    return left.join(small_side(rates), F.col("source").eqNullSafe(F.col("rate_source")), "left").drop("rate_source")


def repetition_rates(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: ``rate_source, source_size, target, whole, fraction, seed``.

    ``sizes`` holds ``doc_id, source, size`` per document.  Among ``SEEDS`` hash
    seeds, each source uses the one whose drawn words come nearest its target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rates = source_targets(totals, weights, max_repeats).select(
        F.col("source").alias("rate_source"), "source_size", "target",
        F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("fraction"))
    rates = stored(rates, "mix-rates")
    drawn = [F.sum(F.when(_draw(k, F.col("doc_id"), F.col("size")) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"drawn_{k}")
             for k in range(SEEDS)]
    misses = F.array(*[F.struct(F.abs(F.col("whole") * F.col("source_size") + F.col(f"drawn_{k}") - F.col("target")).alias("miss"),
                                F.lit(k).alias("seed")) for k in range(SEEDS)])
    return (_same_source(sizes, rates)
            .groupBy("source", "source_size", "target", "whole", "fraction").agg(*drawn)
            .select(F.col("source").alias("rate_source"), "source_size", "target", "whole", "fraction",
                    F.array_min(misses)["seed"].alias("seed")))


def _copies() -> Column:
    extra = _draw(F.col("seed"), F.col("doc_id"), F.col("size")) < F.col("fraction")
    return (F.col("whole") + extra.cast("int")).cast("int")


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per document: ``doc_id, source, size, source_size, target, copies``.

    Texts are read once, to count their words; all later steps use the counts.
    Documents without words have size 0; an empty table gives an empty plan.
    Rows that repeat a doc_id are drawn alike when their sizes are equal.
    """
    sizes = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "mix-sizes")
    rates = stored(repetition_rates(sizes, weights, max_repeats), "mix-rates")
    return _same_source(sizes, rates).select("doc_id", "source", "size", "source_size", "target", _copies().alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as its source's rate says."""
    sizes = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "mix-sizes")
    rates = stored(repetition_rates(sizes, weights, max_repeats), "mix-rates")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", count_words(F.col("text")).alias("size"))
    return (_same_source(rows, rates)
            .select("row", F.explode(F.array_repeat(F.lit(0), _copies())))
            .select("row.*"))
