"""Words of a text, found on its UTF-8 bytes with A-Z lower-cased.

Bytes of non-ASCII characters are all at least 0x80, so byte patterns treat
every such character as a word character without decoding it.
"""

from __future__ import annotations

import re

import numpy as np

# One word character: a digit, an ASCII letter or any non-ASCII character.
WORD_BYTE = rb"[0-9a-z\x80-\xff]"
_find_words = re.compile(WORD_BYTE + rb"+").findall


def lower_ascii(text: str | None) -> bytes:
    """UTF-8 bytes with only A-Z lower-cased; empty for null."""
    return text.encode("utf-8", "replace").lower() if text else b""


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words (runs of digits, letters and non-ASCII characters)."""
    return _find_words(lower_ascii(text))


def count_words(lowered: bytes) -> int:
    return len(_find_words(lowered))


def word_spans(lowered: bytes, numbers: list[int]) -> list[tuple[int, int]]:
    """Code-point ranges of the words with the given numbers (from 0, ascending)."""
    wanted, found = set(numbers), []
    for i, match in enumerate(re.finditer(WORD_BYTE + rb"+", lowered)):
        if i in wanted:
            found.append(match.span())
    return char_offsets(lowered, found)


def char_offsets(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Byte ranges of a UTF-8 text as code-point ranges."""
    if not spans or text.isascii():
        return spans
    starts = (np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80
    before = np.concatenate([[0], np.cumsum(starts)])
    return [(int(before[a]), int(before[b])) for a, b in spans]
