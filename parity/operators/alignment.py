"""Align the column lists of source and copy, so that one inserted column is one difference."""

from __future__ import annotations

from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, functions as F

from parity.operators.schema import column_lists
from parity.sources.catalog import TABLE_COLUMNS

SAME, CASE_ONLY, KEY_FLAG, MOVED, MISSING, EXTRA = "same", "case_only", "key_flag", "moved", "missing_in_copy", "extra_in_copy"
SHARED = (SAME, CASE_ONLY, KEY_FLAG, MOVED)
ALIGNED_TYPE = "array<struct<source_position:int,copy_position:int,source_name:string,copy_name:string,kind:string,is_key:boolean>>"

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def align(source: list[str], copy: list[str]) -> list[tuple[int, int]]:
    """Places of the names that keep their order on both sides, as pairs.

    This is a longest common subsequence.  Names pair when they are equal but for
    the case of A-Z; most exactly equal ones count first, then most pairs, then the
    least list of pairs.
    """
    folded = [[name.translate(_LOWER) for name in side] for side in (source, copy)]
    best = [[(0, 0)] * (len(copy) + 1) for _ in range(len(source) + 1)]

    def paired(i: int, j: int) -> tuple[int, int]:
        exact, pairs = best[i + 1][j + 1]
        return exact + (source[i] == copy[j]), pairs + 1

    for i in range(len(source) - 1, -1, -1):
        for j in range(len(copy) - 1, -1, -1):
            best[i][j] = max(best[i + 1][j], best[i][j + 1], paired(i, j) if folded[0][i] == folded[1][j] else (0, 0))
    pairs, i, j = [], 0, 0
    while best[i][j] != (0, 0):
        i, j = next((a, b) for a in range(i, len(source)) for b in range(j, len(copy))
                    if folded[0][a] == folded[1][b] and paired(a, b) == best[i][j])
        pairs.append((i, j))
        i, j = i + 1, j + 1
    return pairs


def _compare_lists(source: list, copy: list) -> list[tuple]:
    """Every column of either side once, with what became of it (``ALIGNED_TYPE``)."""
    pairs = align([c["column_name"] for c in source], [c["column_name"] for c in copy])
    found = []
    for i, j in pairs:
        s, d = source[i], copy[j]
        kind = CASE_ONLY if s["column_name"] != d["column_name"] else KEY_FLAG if s["is_key"] != d["is_key"] else SAME
        found.append((s, d, kind))
    # A name that is left over on both sides has moved; repeats pair in order.
    left = defaultdict(list)
    for j in sorted(set(range(len(copy))) - {j for _, j in pairs}, reverse=True):
        left[copy[j]["column_name"].translate(_LOWER)].append(copy[j])
    for i in sorted(set(range(len(source))) - {i for i, _ in pairs}):
        same = left[source[i]["column_name"].translate(_LOWER)]
        found.append((source[i], same.pop(), MOVED) if same else (source[i], None, MISSING))
    found += [(None, d, EXTRA) for columns in left.values() for d in columns]
    value = lambda column, name: column[name] if column else None
    return [(value(s, "position"), value(d, "position"), value(s, "column_name"), value(d, "column_name"), kind, bool(value(s, "is_key")))
            for s, d, kind in found]


def align_columns(catalog: DataFrame) -> DataFrame:
    """Per table with columns on both sides: all its ``columns`` (``ALIGNED_TYPE``)."""
    lists = column_lists(catalog)
    side = lambda n, name: lists.where(F.col("side") == n).select(*TABLE_COLUMNS, F.col("cols").alias(name))
    compared = F.udf(_compare_lists, ALIGNED_TYPE, useArrow=False)
    return side(1, "s").join(side(2, "d"), TABLE_COLUMNS).select(*TABLE_COLUMNS, compared("s", "d").alias("columns"))


def column_drift(aligned: DataFrame) -> DataFrame:
    """One row per difference between the column lists of :func:`align_columns`."""
    rows = aligned.select(*TABLE_COLUMNS, F.inline("columns"))
    return rows.where(F.col("kind") != SAME).drop("is_key")
