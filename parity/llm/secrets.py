"""Credentials in texts: fixed patterns, and a tagger for those that no pattern describes.

The tagger sees the shape of tokens, their neighbours and traits of the whole
text.  It learns from the patterns' matches, and from made-up secrets of many forms
that are planted into ordinary passages next to harmless look-alikes.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, digits
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from parity.llm.crf import BUCKETS, ChainTagger, best_path, may_leave_outside
from parity.llm.storage import stored

# The name of a credential, up to its value.
_NAMED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*"""
# Kinds of secrets with a fixed form, in order: pattern, the group that holds the
# secret itself, and the least length of that group.
PATTERNS = {
    "assign": (re.compile(_NAMED + r"""["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = (*PATTERNS, "quoted", "tagged")
# Bounds of the training sample: rows looked at, pieces used, characters around a match.
SAMPLE_ROWS = 40_000
SAMPLE_PIECES = 3_000
CONTEXT = 160
# A tagged run of tokens counts as a secret from this many characters on, unless it
# touches another secret or follows the name of a credential.
LEAST_TAGGED = 12
# What stands in a redacted text for a secret.
MASK = "[SECRET]"

# A named value in quotes, to the closing quote in its line: all of it is secret if it
# starts like a value of the first pattern, or has six characters and no space.
_quoted = re.compile(_NAMED + r"""(["'])((?:\\.|(?!\2)[^\\\r\n])+)\2""", re.A | re.I)
_secret_value = re.compile(r"[A-Za-z0-9+/_.=-]{6}|\S{6,}\Z")
_after_name = re.compile(_NAMED + r"""["']?\Z""", re.A | re.I)
_token = re.compile(r"[\w+/-]+|[^\w\s]")


def _names_credentials(text: str) -> bool:
    """Whether a word that the first pattern starts with occurs in any case."""
    lowered = text.lower()
    return any(word in lowered for word in ("password", "passwd", "secret", "token", "apikey", "api_key"))


def pattern_matches(text: str) -> list[tuple[int, int, str, int, int]]:
    """``(start, end, kind, secret start, secret end)`` of every pattern match, by start, then kind."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if kind == "assign" and not _names_credentials(text):
            continue
        found += [(m.start(), order, m.end(), kind, *m.span(group)) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(start, end, kind, a, b) for start, _, end, kind, a, b in sorted(found)]


def quoted_values(text: str) -> list[tuple[int, int]]:
    """Ranges of whole secret values that stand in quotes after the name of a credential."""
    if not _names_credentials(text):
        return []
    return [m.span(3) for m in _quoted.finditer(text) if _secret_value.match(m[3])]


class Ranges:
    """Ranges of a text, joined where they overlap or touch."""

    def __init__(self, ranges: Iterable[tuple[int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(ranges):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touch(self, start: int, end: int) -> bool:
        at = bisect_left(self.ends, start)
        return at < len(self.starts) and self.starts[at] <= end

    def gaps(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """The parts from ``start`` to ``end`` that no range covers."""
        at = bisect_right(self.ends, start)
        while start < end:
            stop = min(end, self.starts[at]) if at < len(self.starts) else end
            if start < stop:
                yield start, stop
            start = self.ends[at] if at < len(self.ends) else end
            at += 1


def beyond_matches(text: str, tagged: list[tuple[int, int]], matches: list[tuple[int, int]]) -> list[tuple[int, int, str]]:
    """What quoted values and tagged runs of tokens add to the pattern matches: ``(start, end, kind)``.

    Quotes and spaces at the ends of a tagged part are no secret.
    """
    values = quoted_values(text)
    matched, taken = Ranges(matches), Ranges(matches + values)
    found = [(*part, "quoted") for value in values for part in matched.gaps(*value)]
    for a, b in tagged:
        if b - a >= LEAST_TAGGED or taken.touch(a, b) or _after_name.search(text, max(0, a - CONTEXT), a):
            for start, end in taken.gaps(a, b):
                part = text[start:end]
                start += len(part) - len(part.lstrip("\"' \t\r\n"))
                end -= len(part) - len(part.rstrip("\"' \t\r\n"))
                if start < end:
                    found.append((start, end, "tagged"))
    return found


def _shape(token: str) -> str:
    """Kinds of characters in order, repeats folded: ``Ab12-x`` -> ``Aa0-a``."""
    kinds = ["0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in token]
    return "".join(k for k, before in zip(kinds, ["", *kinds]) if k != before)[:12]


def _feature(kind: str, value: object) -> int:
    return crc32(f"{kind}{value}".encode("utf-8", "replace")) % BUCKETS


_PLAIN = [[_feature("s", shape), _feature("m", "plain"), _feature("w", "long")] for shape in ("a", "Aa")]
_SIZES = [_feature("n", min(n, 16) if n < 16 else min(n // 8, 12) + 16) for n in range(129)]


def describe_token(token: str) -> tuple[int, int, int, int]:
    """Feature ids: shape, mixture of characters, the word if it is short, length class."""
    size = _SIZES[min(len(token), 128)]
    if token.isalpha() and len(token) < 20:
        shape, mixture, word = _PLAIN[token[0].isupper()]
        return shape, mixture, _feature("w", token.lower()) if len(token) <= 8 else word, size
    numerals = sum(map(str.isdigit, token))
    mixture = (numerals > 0, numerals < len(token), token.isupper(), token.islower(), token.isascii(), len(set(token)) * 3 > len(token), len(token) > 14)
    return _feature("s", _shape(token)), _feature("m", mixture), _feature("w", token if len(token) <= 8 and not numerals else "long"), size


def text_traits(text: str) -> tuple[float, float, float]:
    """Features of a whole text: signs usual in code and settings, named credentials, and a constant."""
    signs = sum(map(text.count, "={};<>"))
    return min(1.0, 20 * signs / (len(text) + 1)), float(_names_credentials(text)), 1.0


def _pieces(text: str | None, mark: int) -> list[tuple[str, list[float], bool]]:
    """Training pieces of a text: around each pattern match, and one at a place fixed by ``mark``."""
    if not text:
        return []
    middle, traits = mark % len(text), list(text_traits(text))
    places = [(a, b) for _, _, _, a, b in pattern_matches(text)][:50] + [(middle, middle)]
    return [(text[max(0, a - CONTEXT):b + CONTEXT], traits, a < b) for a, b in places if b - a < 2000]


def training_pieces(docs: DataFrame) -> list[tuple[str, list[float]]]:
    """Bounded pieces from a bounded sample of texts, chosen by a hash: as many with matches as without, if there are."""
    total = docs.count()
    mark = F.pmod(F.xxhash64("doc_id", F.lit("secrets")), F.lit(1 << 40))

    @pandas_udf("array<struct<piece:string,traits:array<double>,found:boolean>>")
    def cut(texts: pd.Series, marks: pd.Series) -> pd.Series:
        return pd.Series([[{"piece": p, "traits": t, "found": f} for p, t, f in _pieces(text, int(m))] for text, m in zip(texts, marks)], dtype=object)

    share = min(1.0, SAMPLE_ROWS / max(1, total))
    pieces = (docs.where(mark < int(share * (1 << 40))).select(F.explode(cut("text", mark)).alias("p")).select("p.*")
              .dropDuplicates(["piece"]))
    pieces = stored(pieces, "secret-pieces")
    first = lambda rows: rows.orderBy(F.xxhash64("piece"), "piece").limit(SAMPLE_PIECES // 2).collect()
    return [(r["piece"], r["traits"]) for r in first(pieces.where("found")) + first(pieces.where("not found"))]


def _made_up(rng: Random) -> tuple[str, str, str]:
    """Text before a secret, a secret in one of many forms, and text after it; all are random."""
    letters, lower = ascii_letters + digits, ascii_lowercase + digits
    some = lambda signs, least, most: "".join(rng.choices(signs, k=rng.randint(least, most)))
    form = rng.randrange(8)
    if form == 0:  # A key that names its issuer.
        return "", some(ascii_lowercase, 2, 5) + rng.choice("_-") + some(letters, 16, 44), ""
    if form == 1:
        return "", "-".join([some(ascii_lowercase, 3, 5), *(some(digits if i else letters, 9, 24) for i in range(2))]), ""
    if form == 2:
        return "", some(letters + "+/", 30, 64), ""
    if form == 3:
        return "", some(rng.choice(["0123456789ABCDEF", "0123456789abcdef"]), 24, 64), ""
    if form == 4:  # Three parts, as signed tokens have.
        return "", ".".join(some(letters + "_-", 16, 40) for _ in range(3)), ""
    if form == 5:
        return f"{some(ascii_lowercase, 4, 8)}://{some(ascii_lowercase, 4, 9)}:", some(letters, 8, 20), f"@{some(ascii_lowercase, 4, 9)}.{some(ascii_lowercase, 2, 3)}"
    name = rng.choice(["pwd", "pass", "key", "auth", "credential", "private", "access"])
    name = rng.choice([name, name.upper(), f"{some(ascii_lowercase, 2, 4)}_{name}".upper()])
    return name + rng.choice(["=", ": ", " = "]), some(letters if form == 6 else lower, 12, 32), ""


def _harmless(rng: Random) -> str:
    """Text that looks a little like a secret and is none: addresses, names, numbers, dates."""
    word = lambda: "".join(rng.choice("bdfklmnprstv") + rng.choice("aeiou") for _ in range(rng.randint(2, 5)))
    number = lambda least, most: "".join(rng.choices(digits, k=rng.randint(least, most)))
    return rng.choice([
        lambda: f"https://{word()}.org/{word()}/{word()}-{number(1, 4)}", lambda: f"{word()}.{word()}@{word()}.com", lambda: number(6, 16),
        lambda: f"20{number(2, 2)}-{number(2, 2)}-{number(2, 2)}T{number(2, 2)}:{number(2, 2)}", lambda: "_".join(word() for _ in range(4)),
        lambda: "".join(word().title() for _ in range(4)), lambda: "-".join([word(), word(), number(1, 3)]), lambda: word() * 3,
        lambda: f"{word()}={word()}", lambda: f"+{number(2, 2)} {number(3, 4)} {number(6, 8)}", lambda: f"/{word()}/{word()}/{word()}{number(1, 2)}.txt"])()


def plant(text: str, rng: Random) -> tuple[str, list[tuple[int, int]]]:
    """The text with a made-up secret and something harmless between its words, and where the secret is."""
    before, secret, after = _made_up(rng)
    places = sorted(rng.choices([0, len(text), *(m.start() for m in re.finditer(r"\s", text))], k=2))
    first, middle, last = text[:places[0]], text[places[0]:places[1]], text[places[1]:]
    if rng.random() < 0.5:
        first += f" {_harmless(rng)}"
    else:
        last = f" {_harmless(rng)}{last}"
    start = len(first) + len(middle) + 1 + len(before)
    return f"{first}{middle} {before}{secret}{after} {last}", [(start, start + len(secret))]


class SecretTagger:
    """Tags tokens as outside (0), beginning (1) or inside (2) of a secret."""

    def __init__(self, pieces: list[tuple[str, list[float]]]):
        """Learn from pieces of texts: pattern matches in them, and made-up secrets in two of three pieces without."""
        rng, tokens, tags = Random(17), [], []
        for i, (text, _) in enumerate(pieces):
            spans = quoted_values(text) + [(a, b) for _, _, _, a, b in pattern_matches(text)]
            if not spans and i % 3:
                text, spans = plant(text, rng)
            secret = Ranges(spans)
            found, own = list(_token.finditer(text)), []
            for m in found:
                at = bisect_right(secret.ends, m.start())
                inside = at < len(secret.starts) and secret.starts[at] < m.end()
                own.append(0 if not inside else 1 if m.start() <= secret.starts[at] else 2)
            tokens.append([m.group() for m in found])
            tags.append(own)
        self.tagger = ChainTagger(3, describe_token, text_features=3).fit(tokens, tags, [t for _, t in pieces] or None, epochs=8)

    def find(self, texts: list[str]) -> Iterator[list[tuple[int, int]]]:
        """Code-point ranges of tagged runs of tokens in each whole text."""
        place = 0
        traits = (text_traits(t) for t in texts)
        for scores, lengths in self.tagger.passes((_token.findall(t) for t in texts), traits):
            path = np.zeros(len(scores), dtype=int)
            if len(scores):
                full = lengths[lengths > 0]
                searched = may_leave_outside(scores, full, self.tagger.transitions)
                tokens = np.repeat(searched, full)
                path[tokens] = best_path(scores[tokens], full[searched], self.tagger.transitions)
            for own in np.split(path, np.cumsum(lengths)[:-1]):
                yield self._spans(texts[place], own) if own.any() else []
                place += 1

    @staticmethod
    def _spans(text: str, tags: np.ndarray) -> list[tuple[int, int]]:
        spans: list[tuple[int, int]] = []
        open_span = False
        for match, tag in zip(_token.finditer(text), tags.tolist()):
            if tag == 2 and open_span:
                spans[-1] = (spans[-1][0], match.end())
            elif tag:
                spans.append(match.span())
            open_span = bool(tag)
        return spans


def find_spans(text: str, tagged: list[tuple[int, int]]) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all secrets, given the tagged ranges, by start, then kind."""
    spans = [(a, b, kind) for a, b, kind, _, _ in pattern_matches(text)]
    spans += beyond_matches(text, tagged, [(a, b) for a, b, _ in spans])
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def masked(text: str, spans: Iterable[tuple[int, int, str]]) -> str:
    """The text with ``MASK`` for every range; ranges that overlap or touch count as one."""
    secret = Ranges((a, b) for a, b, _ in spans)
    return MASK.join(text[a:b] for a, b in zip([0, *secret.ends], [*secret.starts, len(text)]))


def secret_finder(docs: DataFrame):
    """Learn from ``docs``; return a column function ``text -> array of (start, end, kind)``.

    Ranges are code points, end exclusive, ordered by start, then kind.  A kind
    with a fixed pattern covers its whole match; ``quoted`` and ``tagged`` ones are secrets,
    or parts of them, that lie outside all matches.  Null and empty texts have none.
    """
    model = SecretTagger(training_pieces(docs.select("doc_id", "text")))

    @pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            whole = [t or "" for t in texts]
            yield pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in find_spans(text, tagged)]
                             for text, tagged in zip(whole, model.find(whole))], dtype=object)

    return find


def secret_masker(docs: DataFrame):
    """Learn from ``docs``; return a column function that masks all secrets of a text; null stays null."""
    model = SecretTagger(training_pieces(docs.select("doc_id", "text")))

    @pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            whole = [t or "" for t in texts]
            yield pd.Series([None if old is None else masked(text, find_spans(text, tagged))
                             for old, text, tagged in zip(texts, whole, model.find(whole))], dtype=object)

    return mask
