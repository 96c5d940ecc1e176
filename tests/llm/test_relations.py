"""Operators that relate documents, sources or vectors to each other."""

import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from parity.llm import near_duplicates
from parity.llm.components import connected_components
from parity.llm.mixing import mix_documents, mix_plan
from parity.llm.neighbours import nearest_neighbours
from parity.llm.shingles import BANDS, ROWS
from tests.llm.corpora import corpus, documents, prose


def components(nodes, edges):
    root = {n: n for n in nodes}
    def find(a):
        while root[a] != a:
            a = root[a]
        return a
    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (5, 5), (300, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == components({n for a, b in edges if a != b for n in (a, b)}, edges[:-1])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text, size):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def check_groups(spark, rows, size):
    docs = documents(spark, rows)
    got = near_duplicates.near_duplicate_groups(docs, size).collect()
    sets = {r[0]: shingles(r[1], size) for r in rows if r[0] is not None}
    ids = sorted(sets)
    edges = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(ids, edges)
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id)
    return expected


def near_copies(n):
    """Copies of one text with a few words changed, some of them chained; and two that share a common part."""
    rng, base, rows = random.Random(1), prose("base", 120).split(), []
    for i in range(n):
        words = (rows[-1][1].split() if i % 5 == 0 and rows else list(base))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"w{i}"
        rows.append((1000 + i, " ".join(words).replace("ka", "KA") if i % 3 else "\t".join(words), None, None, 0))
    return rows + [(2000 + i, " ".join(base[:60]) + " " + prose(i, 60), None, None, 0) for i in range(20)]


def test_groups_match_comparing_all_pairs(spark):
    expected = check_groups(spark, corpus(30) + near_copies(60), 4)
    assert len(set(expected.values())) < len(expected) - 30


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    check_groups(spark, near_copies(40), 5)


def test_long_texts_are_compared_in_smaller_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    check_groups(spark, near_copies(40), 5)


def test_a_large_bucket_of_near_copies_needs_few_comparisons(spark, monkeypatch):
    """Copies of one made-up text, each with one other word: all are linked, but few members meet in blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    base = prose("hot", 150).split()
    docs = documents(spark, [(i, " ".join(base[:i % 150] + [f"new{i}"] + base[i % 150 + 1:]), None, None, 0) for i in range(1500)])
    met, buckets = [], near_duplicates._buckets

    def counted(nodes, known):
        met.append([buckets(nodes, k).count() for k in (None, known)])
        return buckets(nodes, known)

    monkeypatch.setattr(near_duplicates, "_buckets", counted)
    assert {r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()} == {0}
    before, after = met[0]
    assert after < before / 20


def test_two_near_copies_meet_once_and_only_their_sets_are_read(spark, monkeypatch):
    """They agree in many bands; a row that repeats an id with another text changes nothing."""
    base = prose("pair", 200).split()
    rows = [(i, prose(i, 80), None, None, 0) for i in range(10)]
    rows += [(20, " ".join(base), None, None, 0), (21, " ".join(base[:90] + ["new"] + base[91:]), None, None, 0), (20, prose("other", 90), None, None, 0)]
    met, plans, buckets, stored = [], {}, near_duplicates._buckets, near_duplicates.stored

    def counted(nodes, known):
        met.append(buckets(nodes, known).count())
        return buckets(nodes, known)

    def planned(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, label)

    monkeypatch.setattr(near_duplicates, "_buckets", counted)
    monkeypatch.setattr(near_duplicates, "stored", planned)
    got = near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()
    assert {r.component_id for r in got if r.doc_id >= 20} == {20}
    assert met == [2]
    assert plans["shingle-sets"].count("ArrowEvalPython") == 1


def test_estimates_lose_fewer_pairs_than_bands():
    samples, bits, wanted = near_duplicates.SAMPLES, near_duplicates.SKETCH_BITS, near_duplicates.SIMILARITY
    set_bits, chances = np.arange(bits + 1), [np.eye(1, bits + 1)[0]]
    for _ in range(2 * samples):  # every flip sets a clear bit or clears a set one
        up, down = chances[-1] * (1 - set_bits / bits), chances[-1] * set_bits / bits
        chances.append(np.append(0, up[:-1]) + np.append(down[1:], 0))
    limit = bits * (1 - (1 - 2 / bits) ** (2 * samples * (1 - wanted + near_duplicates.MARGIN))) / 2
    lost = sum(math.comb(samples, d) * (1 - wanted) ** d * wanted ** (samples - d) * chances[2 * d][set_bits > limit].sum()
               for d in range(samples + 1))
    assert lost < (1 - wanted ** ROWS) ** BANDS


def test_no_documents_no_groups(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).count() == 0


def expected_targets(sizes, cap=3):
    """Share by weight; sources above their cap stop there and the rest share again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, list(order), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        over = [s for s in free if level * weight[s] > cap * sizes[s]]
        for s in over or free:
            target[s] = cap * sizes[s] if over else level * weight[s]
        left -= sum(cap * sizes[s] for s in over)
        free = [s for s in free if s not in over] if over else []
    return target


def test_sources_reach_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, prose(i, rng.randint(1, 60)), None, s, 0) for i, s in enumerate(["a"] * 30 + ["b"] * 900 + ["é"] * 300 + ["z"] * 200 + [None] * 100)]
    rows += [(5000, None, None, "empty", 0), (None, "one two", None, "b", 0)]
    docs = documents(spark, rows).withColumn("target", F.lit("kept"))
    plan = mix_plan(docs).collect()
    sizes, taken = {}, {}
    for r in plan:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        assert 0 <= r.copies <= 3
    targets = expected_targets(sizes)
    for r in plan:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, targets[r.source], abs_tol=1e-6)
        assert abs(taken[r.source] - r.target) <= 0.02 * r.target + 60
    assert sorted(plan, key=str) == sorted(mix_plan(docs).collect(), key=str)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in plan)
    assert mix_plan(documents(spark, [])).count() == mix_documents(documents(spark, [])).count() == 0


def test_neighbours_match_sorting_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, (rng.normal(size=8) * rng.uniform(0.5, 2)).tolist()) for i in range(400)]
    vectors += [(400 + i, [1.0] * 8) for i in range(60)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0]), (None, [1.0] * 8), (905, [float("inf")] * 8)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    got = {}
    for r in nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=20, relaxation=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    exact = {i: np.array(v, dtype=np.float32).astype(float) for i, v in vectors}
    for q in (i for i in exact if i % 20 == 0):
        best = sorted(((-round(float(exact[q] @ v), 9), i) for i, v in exact.items() if i != q))[:20]
        assert [i for i, _ in got.pop(q)] == [i for _, i in best]
    assert not got
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
    few = df.where("vec_id < 3")
    assert nearest_neighbours(few, few.where("vec_id = 0")).count() == 2


def test_default_search_misses_little_among_clusters(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(40, 8))
    vectors = centres[random.integers(0, 40, 6000)] + 0.1 * random.normal(size=(6000, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(df, df.where("vec_id % 20 = 0")).collect()}
    products = vectors[::20] @ vectors.T
    products[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    expected = {(20 * q, int(v)) for q, best in enumerate(np.argsort(-products, axis=1)[:, :20]) for v in best}
    assert len(found & expected) >= 0.9 * len(expected)
