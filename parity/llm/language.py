"""Language identification with string kernels.

The kernel of two texts is the number of character n-grams (1 to ``LONGEST``
characters) that occur in both, over the geometric mean of their own numbers of
n-grams.  Landmark texts span the feature space (Nystroem), and ridge regression
of one language against the rest gives a score per language.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

LONGEST = 4
# n-grams are hashed to this many numbers, so a text is one bit per number.
BITS = 1 << 16
# The training sample: texts of each language, about as many in all, and landmarks.  With many
# languages each has fewer texts, but LANDMARKS_EACH landmarks at least.
TEXTS_PER_LANGUAGE = 300
SAMPLE_TEXTS = 6000
LANDMARKS, LANDMARKS_EACH = 160, 2
# Texts whose n-gram bits are held and multiplied at once.
TEXTS_AT_ONCE = 64
UNDETERMINED = "und"
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point -> its lower-case letter; everything but letters -> space."""
    table = np.full(0x110000, 32, dtype=np.uint64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(char.lower()[0])
    return table


def gram_presence(text: str | None) -> np.ndarray | None:
    """Which hashed n-grams occur in the whole text; None without any letter.

    Runs of other characters count as one space; n-grams reach across them.
    """
    if not text:
        return None
    points = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]
    letter = points != 32
    if not letter.any():
        return None
    points = np.concatenate([[np.uint64(32)], points[letter | np.append(letter[1:], False)], [np.uint64(32)]])
    present = np.zeros(BITS, dtype=bool)
    code = np.zeros(len(points), dtype=np.uint64)
    for n in range(min(LONGEST, len(points))):
        code = code[:len(points) - n] * np.uint64(0x100000001B3) + points[n:]
        present[(code * _MULTIPLIERS[n]) >> np.uint64(48)] = True
    return present


@dataclass
class LanguageModel:
    """Landmark texts (over the n-grams they hold) and one weight column per language."""

    languages: list[str]
    grams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, presence: np.ndarray, labels: list[str], ridge: float = 1e-3) -> LanguageModel:
        """Learn from one row of n-gram bits per text.

        Landmarks are taken from the languages in turn.
        """
        languages = sorted(set(labels))
        order = pd.Series(labels).groupby(labels).cumcount().argsort(kind="stable").to_numpy()
        chosen = np.sort(order[:max(LANDMARKS, LANDMARKS_EACH * len(languages))])
        grams = np.flatnonzero(presence[chosen].any(axis=0))
        own = np.sqrt(presence[chosen].sum(axis=1))
        landmarks = (presence[chosen][:, grams] / own[:, None]).astype(np.float32).T
        model = cls(languages, grams, landmarks, np.eye(len(chosen), dtype=np.float64))
        kernel = model.decide(presence)
        values, vectors = np.linalg.eigh(kernel[chosen])
        kept = values > 1e-6 * values.max()
        whiten = vectors[:, kept] / np.sqrt(values[kept])
        features = kernel @ whiten
        targets = (np.array(labels)[:, None] == np.array(languages)).astype(float)
        size = targets.sum(axis=0)
        balance = (targets / size).sum(axis=1)[:, None]
        gram = features.T @ (features * balance) + ridge * np.eye(features.shape[1])
        model.weights = whiten @ np.linalg.solve(gram, features.T @ (targets * balance))
        return model

    def decide(self, presence: np.ndarray) -> np.ndarray:
        """Regression values per text (row) and language, by two matrix products.

        Only a few texts' bits at a time become numbers, which take four times the memory.
        """
        own = np.sqrt(np.maximum(presence.sum(axis=1), 1))
        shared = np.empty((len(presence), self.landmarks.shape[1]), dtype=np.float32)
        for start in range(0, len(presence), TEXTS_AT_ONCE):
            part = slice(start, start + TEXTS_AT_ONCE)
            shared[part] = presence[part, self.grams].astype(np.float32) @ self.landmarks
        return (shared / own[:, None]) @ self.weights


def training_sample(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> tuple[np.ndarray, list[str]]:
    """N-gram bits and labels of a bounded sample of ``docs`` (``doc_id, text, lang``).

    Every label takes part with about ``per_language`` rows, chosen by a hash, or fewer
    if there are many labels.  Only the bits leave the executors.
    """
    counts = {r["lang"]: r["count"] for r in docs.where("lang is not null").groupBy("lang").count().collect()}
    per_language = min(per_language, max(2 * LANDMARKS_EACH, SAMPLE_TEXTS // max(1, len(counts))))
    share = {lang: min(1.0, 1.2 * per_language / n) for lang, n in sorted(counts.items())}
    if not share:
        return np.zeros((0, BITS), dtype=bool), []
    shares = F.from_json(F.lit(json.dumps(share)), "map<string,double>")
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)

    @pandas_udf("binary")
    def bits(texts: pd.Series) -> pd.Series:
        found = (gram_presence(t) for t in texts)
        return pd.Series([None if p is None else np.packbits(p).tobytes() for p in found], dtype=object)

    rows = (docs.where(F.col("lang").isNotNull() & (place < shares[F.col("lang")]))
            .select("lang", place.alias("place"), bits("text").alias("bits")).where("bits is not null")
            .orderBy("place", "lang", "bits").limit(per_language * len(share) * 2).collect())
    presence = np.empty((len(rows), BITS), dtype=bool)
    for own, r in zip(presence, rows):
        own[:] = np.unpackbits(np.frombuffer(r["bits"], dtype=np.uint8))
    return presence, [r["lang"] for r in rows]


def language_detector(docs: DataFrame):
    """Learn from labelled ``docs``; return a column function ``text -> lang, score``.

    ``score`` (0 to 1) is the winning language's regression value, clipped.  Null
    texts and texts without letters are ``und`` with score 0; so are all texts
    when no row is labelled.  Ties go to the language first in order.
    """
    presence, labels = training_sample(docs)
    model = LanguageModel.fit(presence, labels) if labels else None

    @pandas_udf("lang string, score double")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            langs, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
            for start in range(0, len(texts) if model else 0, TEXTS_AT_ONCE):
                found = [(i, p) for i, t in enumerate(texts.iloc[start:start + TEXTS_AT_ONCE], start) if (p := gram_presence(t)) is not None]
                if found:
                    rows = [i for i, _ in found]
                    values = model.decide(np.array([p for _, p in found]))
                    langs[rows] = np.array(model.languages, dtype=object)[values.argmax(axis=1)]
                    scores[rows] = values.max(axis=1).clip(0, 1)
            yield pd.DataFrame({"lang": langs, "score": scores})

    return detect
