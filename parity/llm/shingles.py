"""Hashed word shingles, MinHash bands and odd sketches of texts."""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np

# MinHash values per text, in BANDS groups of ROWS.  Texts of similarity 0.8
# agree in some group but for 3 in a million.
BANDS, ROWS = 32, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
# Shingles hashed at once: few enough for their values to stay in a processor's cache.
MINHASH_BLOCK = 256

_random = np.random.default_rng(20_240_229)
_BYTE = _random.integers(0, 2 ** 64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_XOR = _random.integers(0, 2 ** 32, SAMPLES, dtype=np.uint32)
_TIMES = _random.integers(0, 2 ** 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND = _random.integers(0, 2 ** 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BIT = _random.integers(0, 2 ** 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, _STEP)]))


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of every ``size`` consecutive words.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    Fewer words than ``size`` are one shingle; no words, none.
    """
    joined = b" ".join((text or "").encode("utf-8", "replace").lower().split())
    if not joined:
        return np.zeros(0, dtype=np.uint64)
    data = np.frombuffer(joined + b" ", dtype=np.uint8)
    ends = np.flatnonzero(data == 32) + 1
    starts = np.append(0, ends[:-1])
    lengths = ends - starts
    within = np.arange(len(data)) - np.repeat(starts, lengths)
    longest = 1 << int(lengths.max()).bit_length()
    words = _mix(np.add.reduceat(_BYTE[data] * _powers(longest)[within], starts) + lengths.astype(np.uint64))
    size = min(size, len(words))
    joint = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        joint = joint * _STEP + words[k:len(words) - size + 1 + k]
    # Sorting beats np.unique, which builds a hash table first.
    hashes = np.sort(_mix(joint + np.uint64(size)))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of ``SAMPLES`` hash functions over the shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(short), MINHASH_BLOCK):
        np.minimum(least, ((short[start:start + MINHASH_BLOCK] ^ _XOR) * _TIMES).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal MinHash values in that band."""
    return _mix((least.astype(np.uint64).reshape(BANDS, ROWS) * _BAND).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """Parity bitmap: every MinHash sample flips one bit, so shared samples cancel in an XOR."""
    bits = (_mix(least.astype(np.uint64) * _BIT + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=SKETCH_BITS).astype(np.uint8) & 1).view(np.int64)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name of a whole shingle set; equal sets have equal names."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
