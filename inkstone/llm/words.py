"""Words of many texts at once, as positions and 64-bit hashes.

A word is a longest run of bytes other than space and the control characters
9 to 13. In UTF-8 no other character contains these bytes, so working on bytes
gives the same words as working on characters.

A word's hash is a Rabin-Karp polynomial of its bytes modulo 2**64. With the
running sum ``S[i] = sum(byte[j] * B**j for j < i)``, the polynomial of bytes
``a`` to ``b`` is ``(S[b] - S[a]) * B**-a``, so one pass over the bytes hashes
every word, whatever their number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Odd, so that it has an inverse modulo 2**64.
BASE = 0xA24BAED4963EE407 | 5
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK = 1 << 15

SPACES = re.compile(rb"[\x20\x09-\x0D]")
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """``first[i]`` to ``first[i + 1]`` are the words of text ``i``; ``starts``
    and ``ends`` are byte offsets within ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def word_lists(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in lists of about ``size`` bytes, so that a very long
    text needs no more memory than a short one."""
    start = 0
    while start < len(text):
        cut = SPACES.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end].split()
        start = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    out = np.ones(n, np.uint64)
    if n > 1:
        out[1:] = np.uint64(base)
        np.multiply.accumulate(out, out=out)
    return out


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > BLOCK:
        return powers(BASE, n), powers(INVERSE, n)
    if BLOCK not in _tables:
        _tables[BLOCK] = powers(BASE, BLOCK), powers(INVERSE, BLOCK)
    return _tables[BLOCK]


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words block by block. A block ends between words, so it is longer
    than ``BLOCK`` only where a single word is."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        origin = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, origin + BLOCK, side="left")))
        size = int(ends[j - 1]) - origin
        up, down = _power_tables(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[origin : origin + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        a, b = starts[i:j] - origin, ends[i:j] - origin
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


def words_of(texts: pa.BinaryArray, lower: bool = False) -> Words:
    """The words of a binary Arrow array of texts without nulls. ``lower``
    first turns A to Z into lower case."""
    wide = pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_here = inside[1:-1] & ~inside[2:]
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts_here[cuts] = inside[1:-1][cuts]
    ends_here[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(starts_here)
    ends = np.flatnonzero(ends_here) + 1
    return Words(data, starts, ends, _hash_words(data, starts, ends), np.searchsorted(starts, offsets))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` consecutive values, by
    doubling: the hash of ``2k`` values joins two hashes of ``k``."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    out, have = None, 0
    power, width = hashes, 1
    n = len(hashes) - length + 1
    while width <= length:
        if length & width:
            part = power[have : have + n]
            out = part if out is None else out * np.uint64(pow(BASE, width, 1 << 64)) + part
            have += width
        if 2 * width <= length:
            power = power[:-width] * np.uint64(pow(BASE, width, 1 << 64)) + power[width:]
        width *= 2
    return mix(out)


def whole_runs(first: np.ndarray, length: int) -> np.ndarray:
    """Which runs of ``length`` words lie within a single text."""
    n = max(0, int(first[-1]) - length + 1)
    text_end = np.repeat(first[1:], np.diff(first))[:n]
    return np.arange(n) + length <= text_end
