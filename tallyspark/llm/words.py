"""Words of many texts as NumPy arrays: where they lie and a 64-bit hash of each.

A word is a run of characters other than ASCII white space.  White space is one byte in
UTF-8 and never part of a longer character, so everything works on the encoded bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once by a Python worker, if no single text is longer.
CHUNK_BYTES = 500_000
_BASE = 0x9E3779B97F4A7C15
#: Sequences are hashed as polynomials modulo this prime, at two independent places.
_PRIME = np.uint64((1 << 31) - 1)
_PLACES = (0x2B5A1C37, 0x51E8D40F)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@dataclass
class Words:
    """The words of some texts behind one another.

    ``data`` are the bytes of the texts, ``start`` and ``end`` the places of each word in
    them, ``text`` the number of its text, ``hash`` its hash, and ``first`` the number of
    each text's first word, with the number of all words at the end.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = x ^ x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _modulo(x: np.ndarray) -> np.ndarray:
    """Numbers below 2**33 that are equal to ``x`` modulo the prime."""
    return (x & _PRIME) + (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a base modulo the prime; ``n`` is a power of two."""
    powers = np.ones(n, np.uint64)
    done = 1
    while done < n:
        powers[done:2 * done] = powers[:done] * np.uint64(pow(base, done, int(_PRIME))) % _PRIME
        done *= 2
    return powers


def _rolling(lanes: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each range of two parallel sequences of numbers below 2**31."""
    n = len(lanes[0])
    size = max(1 << 16, 1 << n.bit_length())
    found = (end - start).astype(np.uint64)
    for values, place in zip(lanes, _PLACES, strict=True):
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_modulo(values * _powers(place, size)[:n]), out=sums[1:])
        # Dividing by the power at its start makes a range's sum the same wherever it stands.
        parts = (sums[end] - sums[start]) % _PRIME * _powers(pow(place, -1, int(_PRIME)), size)[start] % _PRIME
        found = mix(found + parts)
    return found


def rolling(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each range of hashes, equal for equal sequences wherever they stand."""
    return _rolling((values >> np.uint64(33), values & _PRIME), start, end)


_BYTE_VALUES = [mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(k)) >> np.uint64(33) for k in range(2)]


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of texts that lie in ``data`` between neighbouring ``offsets``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    border = np.zeros(len(data) + 1, bool)  # a text ends before this byte
    border[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, start, end, text, _rolling(tuple(values[data] for values in _BYTE_VALUES), start, end), first)


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a string array of bounded size: first and last row, bytes and offsets; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right")) - 1)
        yield start, end, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end
