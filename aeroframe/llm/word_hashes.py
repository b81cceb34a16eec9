"""Hashes of words and of runs of words, for whole batches of texts at once.

All are polynomials modulo 2**64 taken from running sums (Rabin-Karp), so the hash of any
run of words costs the same, however long the run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_SYMBOLS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = _SYMBOLS.copy()
_LOWERED[65:91] = _SYMBOLS[97:123]
#: Texts are hashed in parts of about this size, to bound memory.
CHUNK_BYTES = 1 << 20
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... 2**bits - 1, modulo 2**64."""
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """The polynomial of ``values[start:end]`` for each pair of starts and ends."""
    bits = max(16, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, bits)[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), bits)[starts])


def hash_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings ``data[start:end]``."""
    return _run_hashes(_SYMBOLS[np.frombuffer(data, np.uint8)], starts, ends, _BYTE_BASE)


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Hashes of the words of some texts, in order, and where each text's words begin."""

    hashes: np.ndarray
    bounds: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``length`` words that lie within one text."""
        limit = np.repeat(self.bounds[1:], np.diff(self.bounds))
        first = np.flatnonzero(np.arange(len(self.hashes)) + length <= limit)
        return first, _run_hashes(self.hashes, first, first + length, _WORD_BASE)


def _hash_words(texts: list[bytes], symbols: np.ndarray) -> Words:
    data = b"\n".join([*texts, b""])
    codes = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[codes].astype(np.int8), prepend=1, append=1))
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    hashes = _run_hashes(symbols[codes], starts, ends, _BYTE_BASE)
    return Words(hashes, np.searchsorted(starts, text_starts))


def hash_words(texts: list[bytes], lower: bool = False) -> Words:
    """Words are runs of bytes other than ASCII blanks; ``lower`` makes A to Z equal to a to z."""
    symbols = _LOWERED if lower else _SYMBOLS
    part = np.cumsum([len(t) for t in texts]) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    parts = [_hash_words(texts[a:b], symbols) for a, b in zip(cuts, cuts[1:])]
    counts = [np.diff(p.bounds) for p in parts]
    return Words(np.concatenate([p.hashes for p in parts]), np.append(0, np.cumsum(np.concatenate(counts))))
