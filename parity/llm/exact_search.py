"""Exact search of the greatest inner products with a uniform threshold in three phases.

A vector's components are cut into slices, and each slice of each block of vectors
is a list of partial scores for a query.

1. Every list names its first few entries; their full scores give a safe cutoff:
   so many vectors reach it that the result can't hold one below.
2. The cutoff goes to all blocks.  A vector that reaches it must have its share
   of it, cutoff / slices, in at least one slice, so only such entries are collected.
3. For those the other slices are added, and full scores below the cutoff go.

Blocks thus send about ``k`` scores per query in all, instead of ``k`` each.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from parity.llm.vector_blocks import (LOWEST, QUERY_ROWS, common_width, first_of_each, leading, meet, products, stored_blocks,
                                      whole_vectors)

SLICES = 2


def _partial_scores(queries: dict, vectors: dict) -> list[np.ndarray]:
    """Each slice's scores; a vector has none for a query with its own id."""
    width = queries["vector"].shape[1]
    cuts = [slice(width * i // SLICES, width * (i + 1) // SLICES) for i in range(SLICES)]
    return [products(queries["vector"][:, cut], vectors["vector"][:, cut]) for cut in cuts]


def _first_entries(queries: dict, vectors: dict, n: int) -> pd.DataFrame:
    parts = _partial_scores(queries, vectors)
    own = queries["vec_id"][:, None] == vectors["vec_id"]
    named = [leading(np.where(own, LOWEST, part), n) for part in parts]
    entries = np.unique(np.concatenate([row * own.shape[1] + column for row, column in named]))
    row, column = entries // own.shape[1], entries % own.shape[1]
    return pd.DataFrame({"query_id": queries["vec_id"][row], "score": sum(part[row, column] for part in parts)})


def _entries_above(queries: dict, vectors: dict, k: int) -> pd.DataFrame:
    parts = _partial_scores(queries, vectors)
    cutoff = queries["cutoff"]
    share = np.where(cutoff == LOWEST, LOWEST, -(-cutoff // SLICES))[:, None]
    row, column = np.nonzero(np.any([part >= share for part in parts], axis=0) & (queries["vec_id"][:, None] != vectors["vec_id"]))
    score = sum(part[row, column] for part in parts)
    reached = score >= cutoff[row]
    row, column = first_of_each(row[reached], column[reached], score[reached], k)
    return pd.DataFrame({"query_id": queries["vec_id"][row], "vec_id": vectors["vec_id"][column],
                         "score": sum(part[row, column] for part in parts)})


def greatest_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best of ``vectors`` for each of ``queries``, exactly.

    Both tables hold ``vec_id`` and ``embedding``, whose components count as
    ``floor(scale * x)``.  The score is the integer inner product, best first, ties to
    the smaller id; with fewer candidates all are returned.  A vector is no candidate
    for a query with its id.  Rows left out are those of ``whole_vectors`` and those
    that don't have the most common length.  Candidates that repeat an id all count;
    of queries that do, only the one with the least vector.  Empty tables give no rows.
    """
    rows = whole_vectors(vectors, scale)
    width = common_width(rows)
    blocks = stored_blocks(rows.where(F.size("vector") == width))
    if not blocks.count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    asked = whole_vectors(queries, scale).where(F.size("vector") == width).groupBy("vec_id").agg(F.min("vector").alias("vector"))

    n = ceil(2 * k / blocks.count)
    named = meet(blocks, stored_blocks(asked, QUERY_ROWS), lambda q, v: _first_entries(q, v, n), "query_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"))
    cutoffs = named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    with_cutoff = asked.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(LOWEST)))
    found = meet(blocks, stored_blocks(with_cutoff, QUERY_ROWS), lambda q, v: _entries_above(q, v, k), "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
