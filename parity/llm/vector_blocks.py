"""Vectors packed in blocks, so that queries meet all vectors without a row for each pair."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from parity.llm.storage import stored

BLOCK_ROWS = 4096
QUERY_ROWS = 512
# Cells of the grid per core, so that cores that finish early find more work.
CELLS_PER_CORE = 2
# Stands for "no score"; all real scores are greater.
LOWEST = -(1 << 63) + 1


def whole_vectors(df: DataFrame, scale: int, *columns: str) -> DataFrame:
    """``vec_id, vector`` and ``columns``: each component ``x`` of ``embedding`` as the integer ``floor(scale * x)``.

    Rows with a null id and vectors that are null or hold a null or non-finite
    component are left out, as are vectors longer than 2^31, whose products don't fit a long.
    """
    number = F.transform("embedding", lambda x: F.lit(float(scale)) * x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), number.alias("vector"), *columns)
    fits = rows.where(F.col("vec_id").isNotNull() & F.coalesce(finite & (length < 2.0 ** 31), F.lit(False)))
    return fits.withColumn("vector", F.transform("vector", lambda x: F.floor(x)))


def common_width(vectors: DataFrame) -> int:
    """The most frequent number of components (the smallest of several; 0 without vectors)."""
    row = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return row["width"] if row else 0


def packed(rows: DataFrame, block_rows: int) -> DataFrame:
    """``block``: the rows, at most ``block_rows`` together, as pickled arrays by column, in order of ``vec_id``."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block(part: pd.DataFrame) -> pd.DataFrame:
            part = part.sort_values("vec_id", kind="stable")
            arrays = {c: part[c].to_numpy() for c in part.columns if c != "vector"}
            vectors = np.array(part["vector"].tolist())
            arrays["vector"] = vectors.astype(np.int32) if vectors.dtype == np.int64 else vectors
            return pd.DataFrame({"block": [pickle.dumps(arrays)]})

        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            while len(held) >= block_rows:
                yield block(held.iloc[:block_rows])
                held = held.iloc[block_rows:]
        if held is not None and len(held):
            yield block(held)

    return rows.mapInPandas(pack, "block binary")


@dataclass(frozen=True)
class Blocks:
    """Packed rows in the shared folder (column ``block``) and the number of blocks."""

    table: DataFrame
    count: int


def stored_blocks(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> Blocks:
    """``rows``, packed and written once."""
    table = stored(packed(rows, block_rows), "vector-blocks")
    return Blocks(table, table.count())


def _lanes(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def meet(vectors: Blocks, queries: Blocks, compare: Callable[[dict, dict], pd.DataFrame], schema: str) -> DataFrame:
    """What ``compare(queries, vectors)`` gives for every pair of a query block and a vector block.

    The pairs form a grid.  Vector blocks are dealt to its rows and copied along
    them, query blocks to its columns; so the copies grow with the square root of
    the number of cells.  A task holds one pair at a time.
    """
    cells = CELLS_PER_CORE * vectors.table.sparkSession.sparkContext.defaultParallelism
    rows = max(1, min(vectors.count, ceil(sqrt(cells * vectors.count / max(1, queries.count)))))
    columns = max(1, min(queries.count, ceil(cells / rows)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for vector_block, query_block in zip(batch["block"], batch["asked"]):
                yield compare(pickle.loads(query_block), pickle.loads(vector_block))

    deal = lambda n: F.pmod(F.xxhash64("block"), F.lit(n)).cast("int")
    left = vectors.table.select("block", deal(rows).alias("row"), _lanes(columns).alias("column"))
    right = queries.table.select(F.col("block").alias("asked"), _lanes(rows).alias("row"), deal(columns).alias("column"))
    return left.join(right, ["row", "column"]).select("block", "asked").mapInPandas(run, schema)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, one row per query."""
    largest = lambda x: float(np.abs(x.astype(np.float64)).max(initial=0))
    kind = np.float64 if largest(queries) * largest(vectors) * queries.shape[1] < 2 ** 53 else np.int64
    return (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)


def leading(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` greatest scores, best first, ties to the earlier column."""
    least = np.full(len(scores), LOWEST + 1)
    if scores.shape[1] > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
    row, column = np.nonzero(scores >= least[:, None])
    return first_of_each(row, column, scores[row, column], k)


def first_of_each(row: np.ndarray, column: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best entries of each row from a list of scored entries."""
    order = np.lexsort((column, -score, row))
    row = row[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], column[order][best]
