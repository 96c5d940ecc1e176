"""Exact search and hard negatives against plain loops over all pairs."""

import math
from collections import defaultdict

import numpy as np
import pytest

from parity.llm import exact_search, hard_negatives, vector_blocks
from parity.llm.exact_search import greatest_products
from parity.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def made_up_rows(n: int, width: int, seed: int):
    """Clustered vectors with many exact repeats, and some that can't be scored."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(6, width))
    rows = []
    for i in range(n):
        near = centres[i % 6] + random.normal(size=width) * 0.3
        vector = [float(np.float32(x)) for x in (centres[0] if i % 3 == 0 else near)]
        rows.append((i, vector, i * 7 // 5 % 4, "extra"))
    odd = [None, [], [1.0] * (width - 1), [None] + [1.0] * (width - 1), [float("nan")] * width, [float("inf")] * width, [0.0] * width]
    rows += [(n + i, v, 1, "extra") for i, v in enumerate(odd)]
    return rows + [(None, rows[0][1], 1, "extra"), (n + 20, rows[1][1], None, "extra")]


def whole(rows, scale, width):
    usable = lambda v: v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)
    return [(i, [math.floor(scale * x) for x in v], label) for i, v, label, _ in rows if i is not None and usable(v)]


def ranked(query, candidates):
    product = lambda v: sum(a * b for a, b in zip(query[1], v))
    return sorted((-product(v), i, label) for i, v, label in candidates if i != query[0])


@pytest.fixture()
def small_blocks(monkeypatch):
    """Many blocks, so that thresholds and windows cross them."""
    for module in (exact_search, hard_negatives):
        monkeypatch.setattr(module, "QUERY_ROWS", 7)
        monkeypatch.setattr(module, "stored_blocks", lambda rows, most=16: vector_blocks.stored_blocks(rows, most))


@pytest.mark.parametrize("n, k", [(200, 5), (200, 1), (12, 20)])
def test_greatest_products(spark, small_blocks, n, k):
    rows = made_up_rows(n, 8, n + k)
    table = spark.createDataFrame(rows, SCHEMA)
    found = defaultdict(list)
    for r in sorted(greatest_products(table, table.where("vec_id % 3 = 1 or vec_id is null"), k=k).collect(), key=lambda r: r["rank"]):
        assert r["rank"] == len(found[r["query_id"]]) + 1
        found[r["query_id"]].append((-r["score"], r["vec_id"]))
    vectors = whole(rows, 64, 8)
    assert found == {q[0]: [x[:2] for x in ranked(q, vectors)[:k]] for q in vectors if q[0] % 3 == 1}


def test_few_scores_pass_the_cutoff():
    """Blocks together name about as many entries as the result holds, not ``k`` each."""
    random = np.random.default_rng(5)
    block = lambda ids: {"vec_id": ids, "vector": random.integers(-99, 99, size=(len(ids), 16))}
    queries = block(np.arange(10))
    blocks = [block(np.arange(1000 * i, 1000 * i + 1000) + 10) for i in range(20)]
    named = [exact_search._first_entries(queries, b, 2) for b in blocks]
    scores = defaultdict(list)
    for part in named:
        for query, score in zip(part["query_id"], part["score"]):
            scores[query].append(score)
    queries["cutoff"] = np.array([sorted(scores[q])[-20] for q in range(10)])
    collected = [exact_search._entries_above(queries, b, 20) for b in blocks]
    assert 200 <= sum(map(len, collected)) < 1000


def hard_by_loops(rows, anchor_ids, width):
    vectors = [v for v in whole(rows, 256, width) if v[2] is not None]
    for anchor in vectors:
        if anchor[0] in anchor_ids:
            order = ranked(anchor, vectors)
            for positive, positive_id, _ in [x for x in order if x[2] == anchor[2]][:5]:
                inside = [x for x in order if x[2] != anchor[2] and 30 * -positive <= 100 * -x[0] <= 90 * -positive][:10]
                yield from ((anchor[0], positive_id, n + 1, i, -positive, -score) for n, (score, i, _) in enumerate(inside))


@pytest.mark.parametrize("n", [150, 9])
def test_hard_negatives(spark, small_blocks, n):
    rows = made_up_rows(n, 4, n)
    rows += [(n + 30 + i, [0.0] * 4, i % 4, "extra") for i in range(15)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, mine_hard_negatives(table, table.where("vec_id % 5 = 0")).collect()))
    expected = sorted(hard_by_loops(rows, set(range(0, n + 50, 5)), 4))
    assert found == expected and expected


def test_tied_negative_before_its_positive():
    entries = [((1, 0, 3), False), ((1, 0, 4), True), ((1, 0, 5), False), ((2, -9, 3), True), ((2, -8, 1), False)]
    assert list(hard_negatives.open_windows(entries, 10, 30, 90)) == [(1, 4, 1, 3, 0, 0), (1, 4, 2, 5, 0, 0), (2, 3, 1, 1, 9, 8)]


def test_products_of_large_numbers_are_exact():
    a, b = np.array([[2 ** 30, 1]], dtype=np.int32), np.array([[2 ** 30, 1], [2 ** 30, 2]], dtype=np.int32)
    assert vector_blocks.products(a, b).tolist() == [[2 ** 60 + 1, 2 ** 60 + 2]]


def test_no_vectors(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert greatest_products(table, table).collect() == [] and mine_hard_negatives(table, table).collect() == []
