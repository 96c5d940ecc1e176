"""Toxic passages, tagged by a conditional random field.

Documents are labelled, words are not.  The words that explain the toxic labels
are found first; tagged occurrences of them train the field.  A document's score
comes from the tag probabilities of all its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from parity.functions.joins import small_side
from parity.llm.crf import BUCKETS, ChainTagger, marginals
from parity.llm.words import lower_ascii, split_words, word_spans

# Bounds of the training sample: documents of each label, and characters of one.  A longer
# text is represented by PASSAGES of it, evenly spaced from its beginning to its end.
TEXTS_PER_LABEL = 1500
LONGEST_TEXT = 20_000
PASSAGES = 20
# Words of one training piece, and of a section in which a word counts once.
PIECE, SECTION = 48, 500
# Bytes of the beginnings of words that count as features.
STEM_LENGTHS = (4, 5, 6, 7)


def stems(word: bytes) -> list[bytes]:
    """The word and its beginnings; inflected and compound insults share one."""
    return [word, *(word[:n] + b"-" for n in STEM_LENGTHS)]


def describe_word(word: bytes) -> list[int]:
    """Feature ids of a word, one for each of its stems."""
    return [crc32(stem) % BUCKETS for stem in stems(word)]


def telling_stems(texts: list[list[bytes]], toxic: list[bool]) -> set[bytes]:
    """Words and beginnings of words that mark toxic texts, given every text's words.

    A stem is counted once for each pair of a word before it and a word with it,
    so copies of one text don't make their words telling.  It is telling when so
    many places would hardly ever fall into toxic texts by chance, and at most one
    section of a clean text holds it for every 20 places.
    """
    places: dict[bytes, set[tuple[bytes, bytes]]] = {}
    clean: Counter = Counter()
    sizes = [0, 0]
    for words, bad in zip(texts, toxic):
        sizes[bad] += len(words)
        if bad:
            for pair in set(zip([b"", *words], words)):
                for stem in stems(pair[1]):
                    places.setdefault(stem, set()).add(pair)
        else:
            for start in range(0, len(words), SECTION):
                clean.update({stem for word in set(words[start:start + SECTION]) for stem in stems(word)})
    if not all(sizes):
        return set()
    least = (np.log(len(places)) + 3) / np.log(sum(sizes) / sizes[1])
    return {s for s, pairs in places.items() if len(pairs) >= least and clean[s] * 20 <= len(pairs)}


def training_pieces(words: list[bytes], telling: set[bytes], size: int = PIECE) -> list[tuple[list[bytes], list[int]]]:
    """Tagged pieces of a text: those with a telling word, and its middle one."""
    pieces = [words[i:i + size] for i in range(0, len(words), size)]
    tags = [[int(not telling.isdisjoint(stems(w))) for w in piece] for piece in pieces]
    return [(p, t) for i, (p, t) in enumerate(zip(pieces, tags)) if any(t) or i == len(pieces) // 2]


def passages(text: Column) -> Column:
    """The text, or passages of it with ``LONGEST_TEXT`` characters in all."""
    size = LONGEST_TEXT // PASSAGES
    start = lambda i: (i * (F.length(text) - size) / (PASSAGES - 1)).cast("int") + 1
    cut = F.transform(F.sequence(F.lit(0), F.lit(PASSAGES - 1)), lambda i: F.substring(text, start(i), F.lit(size)))
    return F.when(F.length(text) <= LONGEST_TEXT, text).otherwise(F.array_join(cut, " "))


def training_texts(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> tuple[list[str], list[bool], float]:
    """A bounded sample of labelled texts, about ``per_label`` of each label, and the share of toxic ones.

    A document with several labels is toxic if any says so.  Equal texts count once.
    """
    marked = labels.where("doc_id is not null and toxic is not null")
    sizes = {r["bad"]: r["count"] for r in marked.groupBy((F.col("toxic") > 0).alias("bad")).count().collect()}
    share = F.when(F.col("toxic") > 0, min(1.0, per_label / sizes.get(True, 1))).otherwise(min(1.0, per_label / sizes.get(False, 1)))
    place = F.pmod(F.xxhash64("doc_id", F.lit("labelled")), F.lit(1 << 40)) / float(1 << 40)
    chosen = marked.where(place < share).groupBy("doc_id").agg((F.max("toxic") > 0).alias("bad"))
    rows = (docs.where("text is not null").join(small_side(chosen), "doc_id").select(passages(F.col("text")).alias("text"), "bad")
            .groupBy("text").agg(F.max("bad").alias("bad"))
            .orderBy(F.xxhash64("text"), "text").limit(3 * per_label).collect())
    return [r["text"] for r in rows], [r["bad"] for r in rows], sizes.get(True, 0) / max(1, sum(sizes.values()))


class ToxicityModel:
    """A tagger of toxic words and the weights that turn its tags into a score."""

    def __init__(self, texts: list[str], toxic: list[bool], toxic_share: float):
        words = [split_words(t) for t in texts]
        telling = telling_stems(words, toxic)
        pieces = [piece for own in words for piece in training_pieces(own, telling)]
        self.tagger = ChainTagger(2, describe_word).fit([p for p, _ in pieces], [t for _, t in pieces])
        self.weights = np.zeros(4)
        evidence = np.array([e for e, _ in self._evidence(words)]).reshape(-1, 3)
        inputs, target = np.hstack([evidence, np.ones((len(texts), 1))]), np.array(toxic, dtype=float)
        balance = np.where(toxic, toxic_share / max(1, sum(toxic)), (1 - toxic_share) / max(1, len(toxic) - sum(toxic))) * len(toxic)
        for _ in range(25 if len(texts) else 0):
            chance = 1 / (1 + np.exp(-inputs @ self.weights))
            curve = (inputs * (balance * chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(4)
            self.weights += np.linalg.solve(curve, inputs.T @ (balance * (target - chance)) - 0.1 * self.weights)

    def _evidence(self, words: list[list[bytes]]) -> Iterator[tuple[tuple[float, float, float], list[int]]]:
        """Per text: how likely its likeliest toxic word is, logs of the
        number and the percentage of likely ones; the numbers of its toxic words."""
        for scores, lengths in self.tagger.passes(words, ((),) * len(words)):
            chance = marginals(scores, lengths[lengths > 0], self.tagger.transitions)[0][:, 1] if len(scores) else np.zeros(0)
            for own in np.split(chance, np.cumsum(lengths)[:-1]):
                likely = own[own > 0.5]
                evidence = own.max(initial=0), np.log1p(likely.sum()), np.log1p(100 * likely.sum() / max(1, len(own)))
                yield evidence, np.flatnonzero(own > 0.5).tolist()

    def score(self, texts: list[str | None]) -> Iterator[tuple[float, list[tuple[int, int]]]]:
        """Score of each text and the code-point ranges of its toxic words."""
        for text, (evidence, hits) in zip(texts, self._evidence([split_words(t) for t in texts])):
            value = float(np.dot((*evidence, 1.0), self.weights))
            yield 1 / (1 + np.exp(-value)), word_spans(lower_ascii(text), hits) if hits else []


def toxicity_scorer(docs: DataFrame, labels: DataFrame):
    """Learn from ``docs`` and ``labels``; return a column function ``text -> score, spans``.

    ``score`` (0 to 1) estimates how likely a reader labels the text toxic; null
    and empty texts get the score of a text without toxic words.  With no
    labelled texts every score is 0.5 and nothing is tagged.
    """
    model = ToxicityModel(*training_texts(docs, labels))

    @pandas_udf("score double, spans array<array<int>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(list(model.score(texts.tolist())), columns=["score", "spans"])

    return score
