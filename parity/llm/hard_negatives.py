"""Hard negatives for contrastive training, mined from a sorted stream of scored pairs.

A negative is hard for a positive when it scores within a window below it.  Pairs
are shuffled by anchor and sorted by descending score, so a task sees each positive
before its negatives, and needs to remember only the open windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from parity.llm.storage import stored
from parity.llm.vector_blocks import LOWEST, QUERY_ROWS, common_width, leading, meet, products, stored_blocks, whole_vectors

ANCHORS_PER_TASK = 2000
RESULT_TYPE = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _positives(anchors: dict, vectors: dict, k: int) -> pd.DataFrame:
    """The best of one block with the anchor's label."""
    like = (anchors["label"][:, None] == vectors["label"]) & (anchors["vec_id"][:, None] != vectors["vec_id"])
    scores = np.where(like, products(anchors["vector"], vectors["vector"]), LOWEST)
    row, column = leading(scores, k)
    return pd.DataFrame({"anchor_id": anchors["vec_id"][row], "vec_id": vectors["vec_id"][column], "score": scores[row, column]})


def _negatives(anchors: dict, vectors: dict, k: int, low: int, high: int) -> pd.DataFrame:
    """The best of one block in each of the anchor's windows."""
    scores = products(anchors["vector"], vectors["vector"])
    unlike = anchors["label"][:, None] != vectors["label"]
    found = []
    for n in range(max(map(len, anchors["windows"]), default=0)):
        top = np.array([w[n] if n < len(w) else LOWEST for w in anchors["windows"]])
        below, above = _bounds(top, low, high)
        inside = unlike & (top > LOWEST)[:, None] & (scores >= below[:, None]) & (scores <= above[:, None])
        row, column = leading(np.where(inside, scores, LOWEST), k)
        found.append(row * scores.shape[1] + column)
    entries = np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)
    row, column = entries // scores.shape[1], entries % scores.shape[1]
    return pd.DataFrame({"anchor_id": anchors["vec_id"][row], "vec_id": vectors["vec_id"][column], "score": scores[row, column]})


def _bounds(score, low: int, high: int):
    """Least and greatest whole score between ``low`` and ``high`` percent of ``score`` (a number or an array)."""
    whole, rest = score // 100, score % 100
    return whole * low - (-rest * low // 100), whole * high + rest * high // 100


def open_windows(entries: Iterable[tuple[tuple[int, int, int], bool]], k: int, low: int, high: int) -> Iterator[tuple]:
    """Rows of ``RESULT_TYPE`` from ``((anchor, -score, id), positive?)`` entries in order of their keys.

    A positive opens a window, and each negative inside is emitted at once, until
    the window has ``k``.  Kept are the open windows and at most ``k`` negatives that
    tie with the current score, which a positive later in the tie may still claim.
    """
    for anchor, pairs in groupby(entries, key=lambda entry: entry[0][0]):
        windows: list[list[int]] = []
        ties: list[int] = []
        level = None
        for (_, negated, vector), positive in pairs:
            score = -negated
            if score != level:
                level, ties = score, []
            if positive:
                least, most = _bounds(score, low, high)
                windows.append([vector, score, least, most, 0])
                reached, ids = windows[-1:], ties
            else:
                ties += [vector] if len(ties) < k else []
                reached, ids = windows, [vector]
            for window in reached:
                for negative in ids:
                    if window[2] <= score <= window[3] and window[4] < k:
                        window[4] += 1
                        yield anchor, window[0], window[4], negative, window[1], score


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` in the positive's window (``RESULT_TYPE``).

    Both tables hold ``vec_id, embedding, label``; ``anchors`` are rows of ``vectors``.
    Components count as ``floor(scale * x)``; a score is the integer inner product with
    the anchor, higher first, ties to the smaller id.  Positives are other rows with
    the anchor's label.  Negatives have another label and score ``low`` to ``high``
    percent of the positive.  Fewer are returned where there are fewer.  Rows
    without a label, those left out by ``whole_vectors`` and those that don't have the most
    common length take no part.  Rows that repeat an id all count, but of such
    anchors only the one with the least vector.

    Each block of vectors sends only what can be in the result: its best
    positives, then its best negatives in the windows of the anchor's positives.
    """
    if not 0 <= low <= high <= 100:
        raise ValueError("windows must lie below their positive: 0 <= low <= high <= 100")
    spark = vectors.sparkSession
    clean = lambda df: whole_vectors(df.where("label is not null"), scale, "label")
    rows = clean(vectors)
    width = common_width(rows)
    blocks = stored_blocks(rows.where(F.size("vector") == width))
    if not blocks.count:
        return spark.createDataFrame([], RESULT_TYPE)
    asked = clean(anchors).where(F.size("vector") == width).groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("row")).select("vec_id", "row.*")

    scored = "anchor_id long, vec_id long, score long"
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    alike = meet(blocks, stored_blocks(asked, QUERY_ROWS), lambda a, v: _positives(a, v, positives), scored)
    alike = stored(alike.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives).drop("rank"), "positives")
    windows = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("windows"))
    unlike = meet(blocks, stored_blocks(asked.join(windows, "vec_id"), QUERY_ROWS), lambda a, v: _negatives(a, v, negatives, low, high), scored)
    pairs = stored(alike.withColumn("positive", F.lit(True)).unionByName(unlike.withColumn("positive", F.lit(False))), "scored-pairs")

    tasks = max(spark.sparkContext.defaultParallelism, ceil(windows.count() / ANCHORS_PER_TASK))
    keyed = pairs.rdd.map(lambda r: ((r["anchor_id"], -r["score"], r["vec_id"]), r["positive"]))
    stream = keyed.repartitionAndSortWithinPartitions(tasks, lambda key: crc32(str(key[0]).encode()))
    return spark.createDataFrame(stream.mapPartitions(lambda entries: open_windows(entries, negatives, low, high)), RESULT_TYPE)
