"""Find benchmark passages in documents by Wu-Manber search over words.

Benchmark items are cut into windows of consecutive words.  A table of word
blocks says how far the search may skip ahead; where it may not skip, the block
selects the windows that end there, and comparing their words confirms them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from parity.llm.storage import stored
from parity.llm.words import split_words

WINDOW = 10
# Most windows, and most bytes of windows, that one search index holds in memory.
INDEX_WINDOWS = 200_000
INDEX_BYTES = 64_000_000

FOUND_TYPE = "n_words long, n_hit long, items array<string>, spans array<array<int>>"


class PassageIndex:
    """Wu-Manber tables for a bounded set of windows: ``{window words: [item ids]}``.

    Windows of one length share a table, so a short one doesn't shorten the
    skips of the others.
    """

    def __init__(self, windows: dict[tuple[bytes, ...], list[str]]):
        self.tables = []
        for length in sorted({len(w) for w in windows}):
            block = min(2, length)
            shifts: dict = {}
            endings: dict = {}
            for words in (w for w in windows if len(w) == length):
                for end in range(block, length + 1):
                    key = words[end - block:end]
                    shifts[key] = min(length - end, shifts.get(key, length))
                endings.setdefault(words[-block:], {}).setdefault(words[:block], []).append(words)
            self.tables.append((length, block, shifts, endings))
        self.windows = windows

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, list[str]]]:
        """``(start, end, items)`` of every window that occurs in ``words``."""
        n = len(words)
        for length, block, shifts, endings in self.tables:
            skip, end, shift_of = length - block + 1, length, shifts.get
            while end <= n:
                key = tuple(words[end - block:end])
                shift = shift_of(key, skip)
                if shift:
                    end += shift
                    continue
                start = end - length
                for window in endings[key].get(tuple(words[start:start + block]), ()):
                    if tuple(words[start:end]) == window:
                        yield start, end, self.windows[window]
                end += 1


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open ranges, as disjoint ranges in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _search(index: PassageIndex, words: list[bytes], items: set[str], spans: list[tuple[int, int]]) -> dict:
    for start, end, owners in index.find(words):
        items.update(owners)
        spans.append((start, end))
    merged = merge_spans(spans)
    return {"n_words": len(words), "n_hit": sum(b - a for a, b in merged), "items": sorted(items), "spans": merged}


def passage_finder(index: PassageIndex):
    """Column function ``(text, found before or null) -> found`` (see ``FOUND_TYPE``)."""

    @pandas_udf(FOUND_TYPE)
    def find(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, before in batches:
            rows = [_search(index, split_words(text), set(items if items is not None else ()),
                            [tuple(s) for s in (spans if spans is not None else ())])
                    for text, items, spans in zip(texts, before["items"], before["spans"])]
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])

    return find


def benchmark_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``item, window`` for every ``size`` consecutive words of each item (``item_id, text``).

    An item of fewer words is one window; one without words has none.
    """

    @pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        def windows(text: str | None) -> list[str]:
            words = [w.decode("utf-8") for w in split_words(text)]
            return [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
        return texts.map(windows)

    return items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                        F.explode(cut("text")).alias("window"))


def _indexes(windows: DataFrame) -> Iterator[PassageIndex]:
    """Search indexes of bounded size that together hold all windows."""
    windows = stored(windows.groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items")), "benchmark-windows")
    n, size = windows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("window")), F.lit(0))).first()
    parts = max(1, ceil(n / INDEX_WINDOWS), ceil(size / INDEX_BYTES))
    for part in range(parts):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).toLocalIterator()
        yield PassageIndex({tuple(r["window"].encode("utf-8").split(b" ")): list(r["items"]) for r in rows})


def mark_passages(docs: DataFrame, items: DataFrame, name: str, size: int = WINDOW, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``name``: what of ``items`` occurs in each text.

    ``n_words`` and ``n_hit`` count the text's words and those inside any
    occurring window; ``items`` lists the ids found, sorted as strings, and
    ``spans`` the word ranges hit.  A null or wordless text has no hits; so have
    all texts when there are no items.  A benchmark too large for one index is
    searched for in several passes over the documents.
    """
    found: Column = F.lit(None).cast(f"struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<array<int>>>")
    marked = docs.withColumn(name, found)
    for turn, index in enumerate(_indexes(benchmark_windows(items, size))):
        if turn:
            marked = stored(marked, "passages")
        marked = marked.withColumn(name, passage_finder(index)(F.col(text), F.col(name)))
    return marked
