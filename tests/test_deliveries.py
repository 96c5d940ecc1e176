"""Ledger jobs against plain Python versions, with restarts and content that many rows share."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from parity import workdir
from parity.operators.recovery import recover_keys
from parity.plans import deliveries
from parity.sinks.deliveries import merge_deliveries
from parity.streaming.deliveries import delivery_figures, verify_deliveries
from tests.conftest import scale_folder
from tests.oracle import assert_same_rows, rows_of

SCHEMA = "account_id long, currency string, entry_no long, remark string"


def ledger(folder, name):
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    key = lambda r: (r["account_id"], r["currency"], r["entry_no"])
    content = lambda r: tuple(r[c] for c in ("branch", "amount_cents", "status", "remark", "booked_at"))
    return [(key(r), content(r), r.get("delivery_no")) for r in rows]


def order(row):
    return [(v is not None, v) for v in row]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_composite_keys(spark, folder):
    folder = scale_folder(folder)
    sides = [defaultdict(list) for _ in range(2)]
    for side, name in zip(sides, ("ledger_src", "ledger_dst")):
        for key, content, _ in ledger(folder, name):
            side[key].append(content)
    text = lambda v: "\\N" if v is None else str(v).replace("\\", "\\\\").replace("\t", "\\t").replace("\r", "\\r").replace("\n", "\\n")
    expected = []
    for key in sides[0].keys() | sides[1].keys():
        s, d = sides[0][key], sides[1][key]
        same = s and d and max(s, key=order) == max(d, key=order)
        status = "dest_only" if not s else "source_only" if not d else "match" if same else "changed"
        expected.append(("\t".join(map(text, key)), status, len(s), len(d)))
    assert_same_rows(rows_of(deliveries.compare_composite_keys(spark, folder)), expected)


def recovered(src, dst):
    known, copied = {k for k, *_ in src}, {k for k, *_ in dst}
    missing = defaultdict(list)
    for key, content, *_ in src:
        if key not in copied:
            missing[content].append(key)
    stray = Counter((key, content) for key, content, *_ in dst if key not in known)
    for (key, content), n in stray.items():
        found = missing.get(content, [])
        if found:
            yield (*key, n, len(found), *(found[0] if len(found) == 1 else (None,) * 3))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_recovered_keys(spark, folder):
    folder = scale_folder(folder)
    expected = list(recovered(ledger(folder, "ledger_src"), ledger(folder, "ledger_dst")))
    assert_same_rows(rows_of(deliveries.recover_damaged_keys(spark, folder)), expected)
    assert expected or folder.endswith("odd")


def test_content_of_thousands_of_rows(spark):
    """4,000 lost and 4,000 damaged rows with the same content would make 16 million pairs."""
    src = [((i, "EUR", 1), ("fee",)) for i in range(4000)] + [((-1, "EUR", 1), ("rent",)), ((-2, "EUR", 1), (None,))]
    dst = [((i, "eur", 1), ("fee",)) for i in range(4000)] + [((None, "EUR", 1), ("rent",))] * 2 + [((-2, None, None), (None,))]
    frame = lambda rows: spark.createDataFrame([(*k, *c) for k, c in rows], SCHEMA)
    found = rows_of(recover_keys(frame(src), frame(dst), deliveries.KEYS))
    assert_same_rows(found, list(recovered(src, dst)))
    assert (None, "EUR", 1, 2, 1, -1, "EUR", 1) in found and len(found) == 4002
    assert recover_keys(frame(src), frame(src), deliveries.KEYS).count() == 0


def figures_of(src, dst):
    source = {key: content for key, content, _ in src}
    held = defaultdict(set)
    for key, _, number in dst:
        held[key].add(number)
    resent = Counter(n for numbers in held.values() for n in numbers if n > min(numbers))
    for number in {n for *_, n in dst}:
        rows = [(key, content) for key, content, n in dst if n == number]
        unknown = sum(key not in source for key, _ in rows)
        match = sum(key in source and source[key] == content for key, content in rows)
        yield number, len(rows), match, len(rows) - match - unknown, unknown, resent[number]


@pytest.mark.parametrize("at_once", [1, 5, 100])
def test_figures_of_deliveries(spark, at_once):
    folder = scale_folder("sf0.01")
    expected = list(figures_of(ledger(folder, "ledger_src"), ledger(folder, "ledger_dst")))
    assert_same_rows(rows_of(deliveries.streaming_verify_deliveries(spark, folder, at_once)), expected)
    assert sum(row[-1] for row in expected)


def test_many_waiting_deliveries_take_few_batches(spark, scratch):
    """Each micro-batch reads the source, so their number must not grow with the deliveries."""
    rows = spark.range(30).selectExpr("id % 7 as account_id", "'EUR' as currency", "1L as entry_no", "'fee' as remark", "id as delivery_no")
    rows.drop("delivery_no").distinct().write.parquet(f"{scratch}/ledger_src.parquet")
    rows.write.parquet(f"{scratch}/ledger_dst.parquet")
    runs = lambda: {n for n in workdir.list_subfolders(spark, workdir.work_root(spark)) if n.startswith("deliveries-")}
    before = runs()
    figures = rows_of(deliveries.streaming_verify_deliveries(spark, scratch, 1))
    assert_same_rows(figures, [(n, 1, 1, 0, 0, int(n >= 7)) for n in range(30)])
    (run,) = runs() - before
    batches = [n for n in workdir.list_subfolders(spark, f"{workdir.work_root(spark)}/{run}/rows") if n.startswith("batch=")]
    assert 1 < len(batches) <= deliveries.MOST_BATCHES


def test_restarts_between_deliveries_and_late_ones(spark, scratch):
    """The last batch runs twice, as after a crash between its output and its commit."""
    src = [((1, "EUR", 1), ("a",), None), ((2, "EUR", 1), (None,), None)]
    dst = [((1, "EUR", 1), ("a",), 1), ((None, None, None), ("x",), 1), ((1, "EUR", 1), ("b",), 3), ((1, "EUR", 1), ("a",), 3),
           ((2, "EUR", 1), (None,), 3), ((None, None, None), ("x",), 4), ((2, "EUR", 1), (None,), 2), ((2, "EUR", 1), (None,), 2)]
    frame = lambda rows, schema: spark.createDataFrame([(*k, *c, n) for k, c, n in rows], f"{schema}, delivery_no long")
    source = frame(src, SCHEMA).drop("delivery_no")
    for number in (1, 3, 4, 2):
        rows = frame([r for r in dst if r[2] == number], SCHEMA).coalesce(1)
        rows.write.mode("append").parquet(f"{scratch}/in")
        arriving = spark.readStream.schema(rows.schema).parquet(f"{scratch}/in")
        for again in (False, True):
            for query in verify_deliveries(source, arriving, deliveries.KEYS, "delivery_no", f"{scratch}/out"):
                query.awaitTermination()
            for name in ("rows", "keys"):
                commits = f"{scratch}/out/{name}-checkpoint/commits"
                last = max(int(f) for f in os.listdir(commits) if f.isdigit())
                if not again:
                    for file in (f"{last}", f".{last}.crc"):
                        if os.path.exists(f"{commits}/{file}"):
                            os.remove(f"{commits}/{file}")
    assert_same_rows(rows_of(delivery_figures(spark, f"{scratch}/out", "delivery_no")), list(figures_of(src, dst)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_deliveries(spark, scratch, folder):
    folder = scale_folder(folder)
    rows = spark.read.parquet(f"{folder}/ledger_dst.parquet")
    newest = {}
    rejected = 0
    for key, content, number in ledger(folder, "ledger_dst"):
        if None in key:
            rejected += 1
        elif key not in newest or order((number, *content)) > order(newest[key]):
            newest[key] = number, *content
    expected = [(k[0], c[1], k[1], k[2], *c[2:], c[0]) for k, c in newest.items()]
    assert_same_rows(rows_of(deliveries.merge_ledger_deliveries(spark, folder, f"{scratch}/once")), expected)
    assert spark.read.parquet(f"{scratch}/once/rejected-1").count() == rejected
    for part in ("delivery_no % 3 = 1", "delivery_no % 3 = 0", "delivery_no % 3 = 1", "delivery_no % 3 = 2"):
        merged = merge_deliveries(rows.where(part), deliveries.KEYS, "delivery_no", f"{scratch}/parts")
    assert merged.columns == rows.columns
    assert_same_rows(rows_of(merged), expected)
