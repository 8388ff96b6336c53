"""Vectorised word hashing of Arrow text columns.

A word is a run of characters other than space and the control characters 9 to 13.
Texts are hashed in pieces of a few hundred kilobytes, cut at white space, so working
memory stays small whatever the length of a text; only a few numbers per word are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


class Words(NamedTuple):
    """Words of several texts in a row: hashes, first bytes, ends, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(32)
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's first byte and the end; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def is_space(raw: np.ndarray) -> np.ndarray:
    return (raw == 32) | ((raw - np.uint8(9)) < 5)


def lowered(raw: np.ndarray) -> np.ndarray:
    """Bytes with A to Z read as a to z."""
    return raw | (((raw - np.uint8(65)) < 26).view(np.uint8) << np.uint8(5))


_powers: dict[int, np.ndarray] = {}


def _power(n: int, base: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        table = np.full(max(n, PIECE_BYTES + 4096), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table)
    return _powers[base][:n]


def pieces(raw: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into pieces that end at white space or at the end."""
    at = 0
    while at < len(raw):
        end = min(at + PIECE_BYTES, len(raw))
        while end < len(raw) and not (space := is_space(raw[end : end + 4096])).any():
            end = min(end + 4096, len(raw))
        if end < len(raw):
            end += int(space.argmax())
        yield at, end
        at = end


def letter_runs(raw: np.ndarray) -> np.ndarray:
    """0 for white space, 1 for letters and all beyond ASCII, 2 for digits, 3 for other characters."""
    kind = np.full(len(raw), 3, np.uint8)
    kind[((raw - np.uint8(48)) < 10)] = 2
    kind[(((raw | np.uint8(32)) - np.uint8(97)) < 26) | (raw > 127)] = 1
    kind[is_space(raw)] = 0
    return kind


def hashed_words(texts: pa.Array, lower: bool = True, runs: bool = False) -> Words:
    """A 64-bit hash of every word of the texts, with its place.

    ``lower`` reads A to Z as a to z. With ``runs``, letters, digits and other characters
    are words of their own. A null text has no words.
    """
    raw, bounds = text_bytes(texts)
    inverse = pow(_BASE, -1, 1 << 64)
    hashes, starts, ends = [], [], []
    for at, end in pieces(raw):
        piece = raw[at:end]
        word = letter_runs(piece) if runs else ~is_space(piece)
        new = np.empty(len(piece) + 1, dtype=bool)
        new[0], new[-1] = True, True
        np.not_equal(word[1:], word[:-1], out=new[1:-1])
        new[bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end)] - at] = True
        edges = np.flatnonzero(new)
        inside = word[edges[:-1]] != 0
        first, last = edges[:-1][inside], edges[1:][inside]
        if not len(first):
            continue
        sums = np.empty(len(piece) + 1, dtype=np.uint64)
        sums[0] = 0
        values = (lowered(piece) if lower else piece).astype(np.uint64)
        values += np.uint64(1)
        values *= _power(len(piece), _BASE)
        np.cumsum(values, out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * _power(len(piece), inverse)[first]))
        starts.append(first + at)
        ends.append(last + at)
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(bounds), np.int64))
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), start, np.concatenate(ends), np.searchsorted(start, bounds))


def word_windows(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each window of ``size`` successive words, in order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, size):
        total *= _STEP
        total += words[k : k + n]
    return mix(total)
