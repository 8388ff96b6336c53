"""CRC-32 of many stretches of bytes at once.

A CRC is linear: each byte adds, by exclusive or, a number that depends only on its value and on
its distance from the end, and the length adds a constant. So one table lookup per byte and one
``bitwise_xor.reduceat`` give the CRCs of all stretches. The table covers the last ``DEPTH``
bytes. Longer stretches are cut into blocks of that size from their end, and neighbouring blocks
are folded into one until a single one is left.
"""

from __future__ import annotations

import zlib

import numpy as np

DEPTH = 64
PIECE_BYTES = 1 << 18


def _advance(crcs: np.ndarray, by: np.ndarray) -> np.ndarray:
    """The contributions as they are when more bytes follow; ``by`` holds one table per byte of the CRC."""
    return by[0][crcs & 255] ^ by[1][crcs >> 8 & 255] ^ by[2][crcs >> 16 & 255] ^ by[3][crcs >> 24]


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte adds at each distance from the end, and the tables to advance by ``DEPTH`` bytes."""
    last = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    rows = [last]
    for _ in range(DEPTH - 1):
        rows.append(rows[-1] >> 8 ^ last[rows[-1] & 255])
    by = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for _ in range(DEPTH):
        by = by >> 8 ^ last[by & 255]
    return np.concatenate(rows), by


_PLACED, _BLOCK = _tables()


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each of the sizes, in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)


def _folded(blocks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fold the blocks of each stretch, of which there are ``counts``, into one contribution."""
    by = _BLOCK
    while counts.max() > 1:
        ends = np.cumsum(counts)
        halves = (counts + 1) // 2
        first = np.repeat(ends - counts, halves)
        right = np.repeat(ends - 1, halves) - 2 * (np.repeat(np.cumsum(halves), halves) - 1 - np.arange(halves.sum()))
        left = np.where(right > first, blocks[right - 1], np.uint32(0))  # leading zeros add nothing
        blocks, counts = _advance(left, by) ^ blocks[right], halves
        by = _advance(by, by)
    return blocks


def span_crcs(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``raw[start:end]`` for each pair; the stretches may overlap but not be empty."""
    crcs = np.empty(len(starts), np.uint32)
    upto = np.cumsum(ends - starts)
    at = 0
    while at < len(starts):
        until = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + PIECE_BYTES, "right")))
        start, size = starts[at:until], (ends - starts)[at:until]
        place = _ranges(start, size)
        after = np.repeat(ends[at:until] - 1, size) - place
        added = _PLACED[(after % DEPTH << 8) + raw[place]]
        counts = (size + DEPTH - 1) // DEPTH
        firsts = np.cumsum(size) - size
        if counts.max() > 1:
            inner = _ranges(np.zeros_like(counts), counts)  # the first block of a stretch may be short
            firsts = np.repeat(firsts, counts) + np.where(
                inner > 0, np.repeat(size - counts * DEPTH, counts) + inner * DEPTH, 0)
        lengths, which = np.unique(size, return_inverse=True)
        constants = np.array([zlib.crc32(bytes(n)) for n in lengths.tolist()], np.uint32)
        crcs[at:until] = _folded(np.bitwise_xor.reduceat(added, firsts), counts) ^ constants[which]
        at = until
    return crcs
