"""Queries without reference SQL, checked against brute-force Python or exact results."""

import datetime as dt
import unicodedata
from itertools import combinations

from parity.operators import compare as cmp, quality, variants
from parity.operators.sampling import estimated_match_rate
from parity.plans import keyed, sampling, workspace as ws
from tests.conftest import scale_folder


def brute_unique_key(rows, cols, max_columns=3):
    for size in range(1, max_columns + 1):
        for combo in combinations(range(len(cols)), size):
            vals = [tuple(r[i] for i in combo) for r in rows]
            if all(None not in v for v in vals) and len(set(vals)) == len(vals):
                return [cols[i] for i in combo], size
    return None, 0


def test_discover_unique_key_matches_brute_force(spark):
    cols = ["a", "b", "c", "d"]
    cases = [
        [(1, None, 1, 1), (1, 2, 2, 1), (2, 2, 1, 2)],         # needs two columns
        [(1, 1, 1, 1), (1, 1, 1, 1)],                          # exact repeats: no key
        [(1, 1, 1, 9), (1, 1, 2, 9), (1, 2, 1, 9), (2, 1, 1, 9)],  # needs three columns
        [(5, None, 3, 4), (6, 7, 3, 4)],                       # first column suffices
    ]
    for rows in cases:
        df = spark.createDataFrame(rows, "a int, b int, c int, d int")
        assert quality.discover_unique_key(df) == brute_unique_key(rows, cols), rows


def test_discover_unique_key_on_source(spark):
    row = keyed.discover_unique_key(spark, scale_folder("sf0.001")).first()
    assert (row.key_columns, row.n_columns) == (["id"], 1)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.replace(microsecond=0)
    t = unicodedata.normalize("NFC", v).strip()
    return None if t in ("", "\\N") or t.lower() == "null" else t.lower()


def _brute_status(src, dst, fn):
    out = {}
    for k in {r[0] for r in src} | {r[0] for r in dst}:
        s = [tuple(fn(x) for x in r[1:]) for r in src if r[0] == k]
        d = [tuple(fn(x) for x in r[1:]) for r in dst if r[0] == k]
        key = lambda row: tuple((x is not None, x) for x in row)  # NULL sorts lowest
        if not s:
            out[k] = "dest_only"
        elif not d:
            out[k] = "source_only"
        else:
            out[k] = "match" if max(s, key=key) == max(d, key=key) else "changed"
    return out


def test_normalized_compare_matches_brute_force(spark):
    t = dt.datetime(2025, 1, 1, 10, 0, 0)
    # Made-up rows exercising case, padding, composition, null markers and lost microseconds.
    src = [(1, "Café", t), (2, "a", t), (3, None, t), (4, "x", t.replace(microsecond=5)), (5, "b", t), (6, "q", t)]
    dst = [(1, " café ", t), (2, "A", t), (3, "NULL", t), (4, "x", t), (5, "c", t), (7, "q", t)]
    schema = "id bigint, v string, ts timestamp_ntz"
    got = {r.id: (r.status, r.raw_status) for r in
           variants.normalized_compare(spark.createDataFrame(src, schema), spark.createDataFrame(dst, schema),
                                       ["id"]).collect()}
    norm = _brute_status(src, dst, _norm)
    raw = _brute_status(src, dst, lambda x: x)
    assert got == {k: (s, raw[k]) for k, s in norm.items() if s != "match"}


def test_estimated_match_rate_is_exact_on_small_tables(spark):
    folder = scale_folder("sf0.01")
    est = sampling.sample_estimated_match_rate(spark, folder).first()
    exact = cmp.compare_rows(ws.source(spark, folder), ws.copy(spark, folder), ws.KEYS).where("id IS NOT NULL")
    n = exact.count()
    assert est.sampled_keys == n
    assert abs(est.est_match_share - exact.where("status = 'match'").count() / n) < 1e-12


def test_estimated_match_rate_within_tolerance(spark):
    folder = scale_folder("sf0.1")
    src, dst = ws.source(spark, folder), ws.copy(spark, folder)
    est = estimated_match_rate(src, dst, ws.KEYS, seed=7).first()
    exact = cmp.compare_rows(src, dst, ws.KEYS).where("id IS NOT NULL")
    n = exact.count()
    shares = {s: exact.where(f"status = '{s}'").count() / n for s in cmp.STATUSES}
    assert est.sampled_keys == 20000
    assert abs(est.est_match_share - shares["match"]) <= 0.02 * shares["match"]
    assert abs(est.est_changed_share - shares["changed"]) <= 0.01
    assert abs(est.est_source_only_share - shares["source_only"]) <= 0.01
    assert abs(est.est_dest_only_share - shares["dest_only"]) <= 0.01
    total = est.est_match_share + est.est_changed_share + est.est_source_only_share + est.est_dest_only_share
    assert abs(total - 1.0) < 1e-9


def test_partitioning_never_changes_the_comparison(spark):
    folder = scale_folder("sf0.001")
    src, dst = ws.source(spark, folder), ws.copy(spark, folder)
    base = sorted(map(tuple, cmp.compare_rows(src, dst, ws.KEYS).collect()), key=repr)
    other = sorted(map(tuple, cmp.compare_rows(src.repartition(7), dst.repartition(3, "nam1"), ws.KEYS).collect()),
                   key=repr)
    assert base == other
