"""Nearest neighbours by inner product, searched in vantage-point trees.

Vectors are cut into shards of bounded size; each gets a tree whose leaves know
how far their vectors lie from the vantage points above them.  The triangle
inequality then bounds the distance of a whole leaf, and leaves that can't
improve a query's result are skipped.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from parity.llm.storage import stored
from parity.llm.vector_blocks import QUERY_ROWS, Blocks, meet, stored_blocks

SHARD_ROWS = 8192
LEAF_ROWS = 128
# How much a leaf's bound is stretched before the comparison.  1 never skips a neighbour; more is
# faster, but may miss some where vectors lie in clusters.
RELAXATION = 1.0


@dataclass
class VantageTree:
    """Leaves of one shard, each with its distances to the vantage points above it.

    Vectors get one more coordinate that brings all to length ``radius``, so the
    largest inner product is the smallest distance.
    """

    ids: np.ndarray
    vectors: np.ndarray
    radius: float
    vantages: np.ndarray
    leaves: list[slice]
    above: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, radius: float) -> VantageTree:
        lifted = np.hstack([vectors, np.sqrt(np.maximum(0, radius ** 2 - (vectors ** 2).sum(axis=1)))[:, None]])
        vantages: list[np.ndarray] = []
        order: list[np.ndarray] = []
        paths: list[list[int]] = []
        waiting = [(np.arange(len(ids)), [])]
        while waiting:
            rows, path = waiting.pop()
            if len(rows) <= LEAF_ROWS:
                order.append(rows)
                paths.append(path)
                continue
            centre = lifted[rows].mean(axis=0)
            vantage = lifted[rows[np.argmax(((lifted[rows] - centre) ** 2).sum(axis=1))]]
            near = rows[np.argsort(((lifted[rows] - vantage) ** 2).sum(axis=1), kind="stable")]
            path = [*path, len(vantages)]
            vantages.append(vantage)
            waiting += [(near[:len(near) // 2], path), (near[len(near) // 2:], path)]
        ends = np.cumsum([len(rows) for rows in order])
        leaves = [slice(int(b) - len(rows), int(b)) for rows, b in zip(order, ends)]
        depth = max(map(len, paths))
        above = np.zeros((len(leaves), depth), dtype=np.int64)
        nearest, farthest = np.zeros((len(leaves), depth)), np.full((len(leaves), depth), np.inf)
        for leaf, (rows, path) in enumerate(zip(order, paths)):
            for level, node in enumerate(path):
                away = np.sqrt(((lifted[rows] - vantages[node]) ** 2).sum(axis=1))
                above[leaf, level], nearest[leaf, level], farthest[leaf, level] = node, away.min(), away.max()
        rows = np.concatenate(order)
        return cls(ids[rows], vectors[rows], radius, np.array(vantages).reshape(-1, lifted.shape[1]), leaves, above, nearest, farthest)

    def _bounds(self, directions: np.ndarray) -> np.ndarray:
        """Least possible distance from each query to any vector of each leaf."""
        if not len(self.vantages):
            return np.zeros((len(directions), len(self.leaves)))
        away = np.sqrt(np.maximum(0, 2 * self.radius ** 2 - 2 * directions @ self.vantages[:, :-1].T))[:, self.above]
        return np.maximum(away - self.farthest, self.nearest - away).max(axis=2, initial=0)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query row, vector id, inner product)`` of the best ``k`` per query.

        Leaves are visited from the most promising on, until the stretched bound
        exceeds the distance of a query's k-th result.  Every product is summed in
        the same order, so equal vectors score equally; ties go to smaller ids.
        """
        length = np.sqrt((queries ** 2).sum(axis=1))
        bounds = self._bounds(queries * (self.radius / length)[:, None])
        visit = np.argsort(bounds, axis=1, kind="stable")
        found = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))
        least = np.full(len(queries), -np.inf)
        for turn in range(len(self.leaves)):
            reach = np.sqrt(np.maximum(0, 2 * self.radius ** 2 - 2 * self.radius * least / length)) + 1e-6 * self.radius
            leaf = visit[:, turn]
            active = bounds[np.arange(len(queries)), leaf] * relaxation <= reach
            if not active.any():
                break
            parts = [found]
            for one in np.unique(leaf[active]):
                rows, at = np.flatnonzero(active & (leaf == one)), self.leaves[one]
                scores = np.einsum("qd,nd->qn", queries[rows], self.vectors[at])
                q, n = np.nonzero((scores >= least[rows][:, None]) & (self.ids[at] != ids[rows][:, None]))
                parts.append((rows[q], self.ids[at][n], scores[q, n]))
            row, vector, score = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((vector, -score, row))
            row = row[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            best = order[rank < k]
            full = order[rank == k - 1]
            least[row[rank == k - 1]] = score[full]
            found = (row[rank < k], vector[best], score[best])
        return found


def _usable(vector: Column) -> Column:
    """Whether a vector is finite, complete and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, relaxation: float = RELAXATION) -> DataFrame:
    """``query_id, rank, vec_id, score``: the best ``k`` of ``vectors`` for each of ``queries``.

    Both tables hold ``vec_id`` and ``embedding``.  The score is the inner product
    in double precision; ranks count from 1 and ties go to the smaller id.  A
    vector is never its own neighbour.  Null ids and vectors that are null, zero,
    incomplete, not finite or not of the most common length take no part.
    Queries with the same id count once.  Every vector is indexed, and blocks of
    queries meet the trees on the executors.
    """
    number = F.transform("embedding", lambda x: x.cast("double"))
    clean = lambda df: df.select(F.col("vec_id").cast("long"), number.alias("embedding")).where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    rows = clean(vectors)
    size = F.size("embedding")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    common = rows.groupBy(size.alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("radius")).orderBy(F.desc("n"), "size").first()
    width, radius = (common["size"], common["radius"]) if common else (0, 0.0)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        tree = lambda rows: pd.DataFrame({"block": [pickle.dumps(VantageTree.build(
            rows["vec_id"].to_numpy(), np.array(rows["embedding"].tolist()), radius))]})
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= SHARD_ROWS:
                rows = pd.concat(held, ignore_index=True)
                whole = len(rows) // SHARD_ROWS * SHARD_ROWS
                for start in range(0, whole, SHARD_ROWS):
                    yield tree(rows.iloc[start:start + SHARD_ROWS])
                held = [rows.iloc[whole:]]
        if sum(map(len, held)):
            yield tree(pd.concat(held, ignore_index=True))

    trees = stored(rows.where(size == width).mapInPandas(build, "block binary"), "vector-trees")
    asked = clean(queries).where(size == width).groupBy("vec_id").agg(F.min("embedding").alias("vector"))

    def search(block: dict, tree: VantageTree) -> pd.DataFrame:
        ids, vectors = block["vec_id"], block["vector"]
        row, vector, score = tree.search(ids, vectors, k, relaxation)
        return pd.DataFrame({"query_id": ids[row], "vec_id": vector, "score": score})

    best = meet(Blocks(trees, trees.count()), stored_blocks(asked, QUERY_ROWS), search, "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
