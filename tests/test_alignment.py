"""Aligned column lists against a search through all alignments, and tables compared by what they share."""

import os
from collections import defaultdict
from itertools import combinations, product
import random

import pytest

from parity.operators.alignment import align
from parity.plans import all_tables, catalog
from tests.conftest import scale_folder
from tests.oracle import assert_same_rows, rows_of
from tests.test_all_tables import ACCT, gates_of, name_of, rows


def best_alignment(source, copy):
    """The best of all sets of pairs that don't cross."""
    def alignments():
        for n in range(min(len(source), len(copy)) + 1):
            for s, d in product(combinations(range(len(source)), n), combinations(range(len(copy)), n)):
                if all(source[i].lower() == copy[j].lower() for i, j in zip(s, d)):
                    yield list(zip(s, d))
    return min(alignments(), key=lambda pairs: (-sum(source[i] == copy[j] for i, j in pairs), -len(pairs), pairs))


def test_alignment_is_the_best_of_all():
    random.seed(5)
    for _ in range(300):
        source, copy = (random.choices(["a", "A", "b", "B", "c"], k=random.randint(0, 6)) for _ in range(2))
        assert align(source, copy) == best_alignment(source, copy)


def test_only_ascii_letters_fold():
    assert align(["Ä", "Id"], ["ä", "ID"]) == [(1, 1)]


def drift(folder):
    """Per table with both sides: its pairs of shared columns, and the rows of the drift report."""
    lists = defaultdict(lambda: ([], []))
    for r in rows(folder, "column_catalog"):
        lists[name_of(r)][r["side"] - 1].append((r["position"], r["column_name"], r["column_key"] == ("PRI" if r["side"] == 1 else "primary key")))
    for table, (source, copy) in lists.items():
        if source and copy:
            source.sort(), copy.sort()
            pairs = [(source[i], copy[j]) for i, j in align([c[1] for c in source], [c[1] for c in copy])]
            told = [(s, d, "case_only" if s[1] != d[1] else "key_flag" if s[2] != d[2] else None) for s, d in pairs]
            used = {s[0] for s, _ in pairs}, {d[0] for _, d in pairs}
            left = [d for d in copy if d[0] not in used[1]]
            for s in source:
                if s[0] not in used[0]:
                    moved = next((d for d in left if d[1].lower() == s[1].lower()), None)
                    told.append((s, moved or (None, None), "moved" if moved else "missing_in_copy"))
                    if moved:
                        left.remove(moved)
                        pairs.append((s, moved))
            told += [((None, None), d, "extra_in_copy") for d in left]
            yield table, sorted(pairs), [(*table, s[0], d[0], s[1], d[1], kind) for s, d, kind in told if kind], source


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_of_the_catalogued_tables(spark, folder):
    folder = scale_folder(folder)
    expected = [row for _, _, told, _ in drift(folder) for row in told]
    assert_same_rows(rows_of(catalog.align_drifted_columns(spark, folder)), expected)
    assert {row[-1] for row in expected} >= {"moved", "case_only"} or folder.endswith("odd")


def expected_tables(folder):
    gates, lines = gates_of(folder), defaultdict(lambda: ([], []))
    for r in rows(folder, "table_lines"):
        lines[name_of(r)][r["side"] - 1].append(r["line"].split("\x01"))
    greatest = lambda found: max(found, key=lambda row: [(c is not None, c or "") for c in row])
    for table, pairs, told, source in drift(folder):
        if gates[table][0] or table == ACCT:
            continue
        keys = [c[0] for c in source if c[2]]
        shared = [s[0] for s, _ in pairs]
        places = [i for i, p in enumerate(shared) if p in keys] if keys and set(keys) <= set(shared) else range(len(shared))
        sides = []
        for n in (0, 1):
            found = defaultdict(list)
            for cells in lines[table][n]:
                row = [cells[pair[n][0] - 1] if pair[n][0] <= len(cells) else None for pair in pairs]
                found[tuple(row[i] for i in places)].append(row)
            sides.append(found)
        every = set(sides[0]) | set(sides[1])
        match = sum(k in sides[0] and k in sides[1] and greatest(sides[0][k]) == greatest(sides[1][k]) for k in every)
        even = all(len(sides[0].get(k, [])) == len(sides[1].get(k, [])) for k in every)
        yield (*table, int(match < len(every) or not even), len(lines[table][0]), len(lines[table][1]), match,
               tuple(r[5] for r in sorted(told, key=lambda r: r[3] or 0) if r[7] == "missing_in_copy"),
               tuple(r[6] for r in sorted(told, key=lambda r: r[4] or 0) if r[7] == "extra_in_copy"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drifted_tables_are_compared_by_shared_columns(spark, scratch, folder):
    expected = list(expected_tables(scale_folder(folder)))
    assert_same_rows(rows_of(all_tables.verify_drifted_tables(spark, scale_folder(folder), f"{scratch}/work")), expected)
    differing = sum(row[3] == 1 for row in expected)
    assert expected and len([f for f in os.listdir(f"{scratch}/work/reports") if f.startswith("report=")]) <= differing
