"""Score documents by how well each word follows from the words on both sides.

A small network reads two words before and two after a hidden word and gives a
probability to every entry of the vocabulary: a frequent word, or a class of rarer
ones.  It does so in two steps, first for the entry's group, then within that
group, so most entries are never looked at.  A rarer word's probability is that of
its class times the word's share of the class, taken from the counts of all words.
A document's score is the sum of the log-probabilities of its words, each hidden in turn.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from parity.llm.storage import stored
from parity.llm.words import split_words

# Vocabulary: the most frequent words, then classes that rarer words fall into.
GROUPS, MEMBERS = 16, 32
ENTRIES = GROUPS * MEMBERS
RARE = MEMBERS
FREQUENT = ENTRIES - RARE
# Workers hold the shares of words that make up one in LISTED of all words or more
# (so at most LISTED words); the shares of all others are joined.
LISTED = 200_000
# Stands for the words outside a document.
OUTSIDE = ENTRIES
REACH = 2
WIDTH = 16
# Passes over the corpus; each hides one word in ROUNDS, and together they hide every word.
ROUNDS = 2
BATCH = 8192
# Tasks that add up the networks trained on the parts of the corpus.
MERGERS = 64


def _rare_entry(word: bytes) -> int:
    return FREQUENT + (word[-1] + 7 * len(word)) % RARE


@dataclass
class Vocabulary:
    """The entry of each listed word, and its log-probability within the entry.

    A word that isn't listed falls into a class by its length and last letter.
    """

    places: dict[bytes, int]
    entries: np.ndarray
    shares: np.ndarray
    counts: np.ndarray

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Entry and share of each word, and the words that aren't listed, whose shares are 0."""
        place = np.fromiter(map(self.places.get, words, repeat(len(self.places))), dtype=np.int64, count=len(words))
        entries, shares = self.entries[place], self.shares[place]
        rare = np.flatnonzero(place == len(self.places))
        unlisted = [words[i] for i in rare]
        entries[rare] = [_rare_entry(w) for w in unlisted]
        return entries, shares, unlisted


def count_all_words(docs: DataFrame) -> DataFrame:
    """``word, entry, n``: every word of every text, the class it has if it is rare, and its count; stored."""
    def rows(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": list(counts), "entry": [_rare_entry(w) for w in counts], "n": list(counts.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(split_words(text))
                if len(counts) > 400_000:
                    yield rows(counts)
                    counts.clear()
        if counts:
            yield rows(counts)

    counted = docs.select("text").mapInPandas(count, "word binary, entry int, n long")
    return stored(counted.groupBy("word", "entry").agg(F.sum("n").alias("n")), "word-counts")


def build_vocabulary(docs: DataFrame, words: DataFrame | None = None) -> Vocabulary:
    """Entries from the counts of all words (``words``, counted here if not given); ties are ordered by the word."""
    words = count_all_words(docs) if words is None else words
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    counts = np.zeros(ENTRIES)
    for r in words.groupBy("entry").agg(F.sum("n").alias("n")).collect():
        counts[r["entry"]] = r["n"]
    listed = words.where(F.col("n") * LISTED >= int(counts.sum())).collect()
    for i, r in enumerate(top):
        counts[i] = r["n"]
        counts[r["entry"]] -= r["n"]
    entries = {bytes(r["word"]): r["entry"] for r in listed} | {bytes(r["word"]): i for i, r in enumerate(top)}
    seen = {bytes(r["word"]): r["n"] for r in [*listed, *top]}
    # The last place stands for all words that aren't listed.
    entry = np.array([*entries.values(), 0], dtype=np.uint16)
    shares = np.log(np.array([*(seen[w] for w in entries), 1.0]) / [*counts[entry[:-1]], 1.0])
    # One more than was seen, so that no entry is impossible.
    return Vocabulary({w: i for i, w in enumerate(entries)}, entry, shares, counts + 1)


def _by_group(words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order in which words of one group follow each other, and each group's place in it."""
    groups = words // MEMBERS
    order = np.argsort(groups, kind="stable")
    ends = np.searchsorted(groups, np.arange(GROUPS + 1), sorter=order).tolist()
    return order, [(group, slice(*ends[group:group + 2])) for group in range(GROUPS) if ends[group] < ends[group + 1]]


def _surprise(hidden: np.ndarray, outputs: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The softmax of each row, less one at the chosen column: the gradient of the outputs' logits."""
    wrong = hidden @ outputs
    np.exp(wrong, out=wrong)
    wrong /= wrong.sum(axis=1, keepdims=True)
    wrong[np.arange(len(chosen)), chosen] -= 1
    return wrong


class WindowNetwork:
    """One hidden layer over the words around a place, a softmax over groups of entries and one over each group."""

    def __init__(self, counts: np.ndarray):
        start = np.random.default_rng(11)
        self.inputs = (start.normal(size=(2 * REACH, ENTRIES + 1, WIDTH)) * 0.1).astype(np.float32)
        # The last row of outputs is the bias: how frequent each group, and each entry of its group, is.
        shares = counts.reshape(GROUPS, MEMBERS)
        self.groups = np.vstack([np.zeros((WIDTH, GROUPS)), np.log(shares.sum(axis=1) / counts.sum())]).astype(np.float32)
        self.members = np.zeros((GROUPS, WIDTH + 1, MEMBERS), dtype=np.float32)
        self.members[:, WIDTH] = np.log(shares / shares.sum(axis=1, keepdims=True))

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.groups, self.members

    def load(self, flat: np.ndarray) -> None:
        """Take all parameters from one flat array."""
        at = 0
        for part in self.parameters:
            part[...] = flat[at:at + part.size].reshape(part.shape)
            at += part.size

    def _hidden(self, around: np.ndarray) -> np.ndarray:
        hidden = np.ones((len(around), WIDTH + 1), dtype=np.float32)
        np.tanh(sum(table[words] for table, words in zip(self.inputs, around.T)), out=hidden[:, :WIDTH])
        return hidden

    def log_chances(self, around: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Log-probability of each word given the ones around it."""
        def chosen(hidden: np.ndarray, outputs: np.ndarray, columns: np.ndarray) -> np.ndarray:
            logits = hidden @ outputs
            own = logits[np.arange(len(logits)), columns]
            return own - np.log(np.exp(logits, out=logits).sum(axis=1))

        found = np.empty(len(words))
        for start in range(0, len(words), 8192):
            part = slice(start, start + 8192)
            order, groups = _by_group(words[part])
            own = words[part][order]
            hidden = self._hidden(around[part][order])
            chances = chosen(hidden, self.groups, own // MEMBERS)
            for group, at in groups:
                chances[at] += chosen(hidden[at], self.members[group], own[at] % MEMBERS)
            found[order + start] = chances
        return found

    def train(self, around: np.ndarray, words: np.ndarray, sums: list[np.ndarray], rate: float = 0.08) -> None:
        """One adaptive gradient step on a batch; ``sums`` keeps the squared gradients."""
        def step(weights: np.ndarray, total: np.ndarray, gradient: np.ndarray, at) -> None:
            total[at] += gradient ** 2
            weights[at] -= rate * gradient / np.sqrt(total[at])

        input_sums, group_sums, member_sums = sums
        order, groups = _by_group(words)
        around, words = around[order], words[order]
        hidden = self._hidden(around)
        wrong = _surprise(hidden, self.groups, words // MEMBERS)
        back = wrong @ self.groups[:WIDTH].T
        step(self.groups, group_sums, hidden.T @ wrong, ...)
        for group, at in groups:
            wrong = _surprise(hidden[at], self.members[group], words[at] % MEMBERS)
            back[at] += wrong @ self.members[group, :WIDTH].T
            step(self.members, member_sums, hidden[at].T @ wrong, group)
        back *= 1 - hidden[:, :WIDTH] ** 2
        for table, total, near in zip(self.inputs, input_sums, around.T):
            order = np.argsort(near, kind="stable")
            near = near[order]
            starts = np.flatnonzero(np.diff(near, prepend=-1))
            step(table, total, np.add.reduceat(back[order], starts), near[starts])
        # Keeps every exponential within single precision.
        for outputs in (self.groups[:WIDTH], self.members[:, :WIDTH]):
            np.clip(outputs, -4, 4, out=outputs)


def _windows(texts: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The words around every word of several texts, and the words."""
    gap = np.full(REACH, OUTSIDE)
    line = np.concatenate([gap, *(part for text in texts for part in (text, gap))], dtype=np.int16, casting="unsafe")
    places = np.flatnonzero(line != OUTSIDE)
    return np.stack([line[places + k] for k in range(-REACH, REACH + 1) if k], axis=1), line[places]


def _entries(stored_entries: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(e, dtype=np.uint16) for e in stored_entries]


def hidden_places(texts: Sequence[Sequence[int]], turn: int) -> np.ndarray:
    """Which words of several texts, counted through, a pass hides: every ``ROUNDS``-th of each text."""
    places = [np.arange(len(text)) + len(text) for text in texts]
    return np.flatnonzero(np.concatenate([np.zeros(0, dtype=int), *places]) % ROUNDS == turn)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``row, doc_id, n_words, entries, share, unlisted``, stored: all that training and scoring read of ``docs``.

    ``entries`` are the words' entries, two bytes each; ``share`` sums the listed
    words' log-probabilities within them; ``unlisted`` are the other words.
    """
    def encode(texts: pd.Series) -> pd.DataFrame:
        found = [(len(words), *vocabulary.look_up(words)) for words in map(split_words, texts)]
        return pd.DataFrame({"n_words": [n for n, *_ in found], "entries": [e.tobytes() for _, e, _, _ in found],
                             "share": [float(s.sum()) for _, _, s, _ in found],
                             "unlisted": pd.Series([u for *_, u in found], dtype=object)})

    encoder = F.pandas_udf(encode, "n_words long, entries binary, share double, unlisted array<binary>")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", encoder("text").alias("words"))
    return stored(rows.select("row", "doc_id", "words.*"), "word-entries")


def train_network(encoded: DataFrame, vocabulary: Vocabulary) -> WindowNetwork:
    """Train on all documents: each part of the corpus trains a copy, and the copies are averaged.

    Copies count by how many words they saw.  They are added up on the executors,
    so the driver receives at most ``MERGERS`` of them a round.
    """
    network = WindowNetwork(vocabulary.counts)

    def train(batches: Iterator[pd.DataFrame], turn: int) -> Iterator[pd.DataFrame]:
        choose, seen = np.random.default_rng(turn), 0
        sums = [np.full_like(p, 1e-3) for p in network.parameters]
        for batch in batches:
            for start in range(0, len(batch), 200):
                texts = _entries(batch["entries"].iloc[start:start + 200])
                around, words = _windows(texts)
                hidden = hidden_places(texts, turn)
                choose.shuffle(hidden)
                for at in range(0, len(hidden), BATCH):
                    part = hidden[at:at + BATCH]
                    network.train(around[part], words[part], sums)
                seen += len(hidden)
        if seen:
            flat = np.concatenate([p.ravel() for p in network.parameters]).astype(np.float64)
            yield pd.DataFrame({"seen": [seen], "weights": [(flat * seen).tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, total = 0, 0.0
        for batch in batches:
            for n, weights in zip(batch["seen"], batch["weights"]):
                seen, total = seen + n, total + np.frombuffer(weights)
        if seen:
            yield pd.DataFrame({"seen": [seen], "weights": [total.tobytes()]})

    kind = "seen long, weights binary"
    for turn in range(ROUNDS):
        trained = encoded.select("entries").mapInPandas(lambda batches, turn=turn: train(batches, turn), kind)
        sums = (trained.repartition(MERGERS, F.xxhash64("weights")).sortWithinPartitions("seen", "weights").mapInPandas(add, kind).collect())
        if sums:
            network.load(sum(np.frombuffer(r["weights"]) for r in sums) / sum(r["seen"] for r in sums))
    return network


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, log_chance`` for every row of ``docs`` (``doc_id, text``), learned from the same rows.

    ``log_chance`` sums the log-probabilities of all words of the whole text; it is
    0 for null texts and texts without words.  Rows that repeat an id or a text are
    each learned from and scored; other columns are left out.  An empty table gives no rows.
    """
    words = count_all_words(docs)
    vocabulary = build_vocabulary(docs, words)
    encoded = encode_documents(docs, vocabulary)
    network = train_network(encoded, vocabulary)

    def score(stored_entries: pd.Series) -> pd.Series:
        sums = []
        for start in range(0, len(stored_entries), 200):
            texts = _entries(stored_entries.iloc[start:start + 200])
            owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
            sums.append(np.bincount(owner, network.log_chances(*_windows(texts)), len(texts)))
        return pd.Series(np.concatenate(sums) if sums else [], dtype=float)

    totals = F.array(*[F.lit(float(n - 1)) for n in vocabulary.counts])
    shares = words.select("word", F.log(F.try_divide("n", totals[F.col("entry")])).alias("share"))
    added = (encoded.select("row", F.explode("unlisted").alias("word")).join(shares, "word")
             .groupBy("row").agg(F.sum("share").alias("added")))
    scored = encoded.select("row", "doc_id", "n_words", (F.pandas_udf(score, "double")("entries") + F.col("share")).alias("log_chance"))
    return (scored.join(added, "row", "left")
            .select("doc_id", "n_words", (F.col("log_chance") + F.coalesce("added", F.lit(0.0))).alias("log_chance")))
