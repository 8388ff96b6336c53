"""Lossless compression of token ids: adaptive context mixing drives a range coder.

One block is coded on its own: its model starts empty, so any block can be decoded
without the others, and a checksum of the ids is verified after decoding.

The ids of a block are cut into up to ``LANES`` equal stretches that are coded side by
side, one id of every stretch per step. The stretches share one model, which learns from
every id as soon as its step is coded; numpy then handles a whole step at once. The
decoder repeats the same steps, so both sides always hold the same model.

The model mixes three predictions of the next id: the id that last followed the same two
ids (order 2), the id that last followed the same id (order 1), and the frequencies of
all ids so far (order 0). How much of the probability each prediction gets is learned
from how often it was right before at the same level of trust.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
STEPS_AT_LEAST = 64
#: Ids must lie below this.
ID_LIMIT = 1 << 19

_MAGIC = b"TIDS"
_HEADER = struct.Struct("<4sIIIII")  # magic, ids, id limit of the block, lanes, words, crc32
_MIX_BITS = 12
_PAIR_BITS = 18
_TRUST = 7
_LEVELS = (_TRUST + 1) ** 2 * 2
_U32, _LOW32 = np.uint64(32), np.uint64(0xFFFFFFFF)


class _Model:
    def __init__(self, vocabulary: int, lanes: int) -> None:
        self.bits = 18 if vocabulary <= 1 << 17 else 20
        self.total_bits = np.uint64(self.bits + _MIX_BITS)
        self.counts = np.zeros(vocabulary, np.int64)
        self.below = (np.arange(vocabulary + 1, dtype=np.uint64) << np.uint64(self.bits)) // np.uint64(vocabulary)
        self.owners: np.ndarray | None = None
        # What followed a context last: the id, and in the lowest three bits how far it is trusted.
        self.after_one = np.zeros(vocabulary, np.int32)
        self.after_two = np.zeros(1 << _PAIR_BITS, np.int32)
        self.made = np.zeros(_LEVELS, np.int64)
        self.right_two = np.zeros(_LEVELS, np.int64)
        self.right_one = np.zeros(_LEVELS, np.int64)  # where order 2 was wrong
        self.last = np.zeros(lanes, np.int64)
        self.pair = np.zeros(lanes, np.int64)
        self.steps = 0
        self.recent: list[np.ndarray] = []

    def predict(self) -> tuple[np.ndarray, ...]:
        """The ids predicted by orders 2 and 1 and the shares of orders 2, 1 and 0."""
        self.held_two, self.held_one = self.after_two[self.pair], self.after_one[self.last]
        self.two, self.one = self.held_two >> 3, self.held_one >> 3
        self.level = ((self.held_two & _TRUST) << 4) | ((self.held_one & _TRUST) << 1) | (self.two == self.one)
        most = (1 << _MIX_BITS) - 64
        two, one = self.right_two * most // (self.made + 2), self.right_one * most // (self.made + 2)
        scale = np.uint64(self.bits)
        shares = np.stack((two, one, (1 << _MIX_BITS) - two - one)).astype(np.uint64)
        shares[:2] <<= scale
        return self.two, self.one, *(share[self.level] for share in shares)

    def learn(self, ids: np.ndarray) -> None:
        is_two, is_one = ids == self.two, ids == self.one
        seen = np.bincount(self.level * 4 + is_two * 2 + is_one, minlength=4 * _LEVELS).reshape(_LEVELS, 4)
        self.made += seen.sum(axis=1)
        self.right_two += seen[:, 2] + seen[:, 3]
        self.right_one += seen[:, 1]
        fresh = (ids << 3).astype(np.int32)
        for after, at, held, hit in ((self.after_two, self.pair, self.held_two, is_two),
                                     (self.after_one, self.last, self.held_one, is_one)):
            trust = held & _TRUST
            missed = np.where(trust > 1, held - trust + (trust >> 1), fresh)
            after[at] = np.where(hit, held + (trust < _TRUST), missed)
        self.pair = ((self.last * 0x2F0B4C47 + ids * 0x1E35A7BD) >> 7) & ((1 << _PAIR_BITS) - 1)
        self.last = ids
        self.recent.append(ids)
        self.steps += 1
        if self.steps % 16 == 0 or self.steps & (self.steps - 1) == 0:
            self._count()

    def _count(self) -> None:
        self.counts += np.bincount(np.concatenate(self.recent), minlength=len(self.counts))
        self.recent = []
        sums = np.concatenate(([0], np.cumsum(self.counts)))
        room = (1 << self.bits) - len(self.counts)
        self.below = (np.arange(len(sums)) + sums * room // sums[-1]).astype(np.uint64)
        self.owners = None

    def owner(self, point: np.ndarray) -> np.ndarray:
        """The id whose part of the order 0 distribution holds each point."""
        if self.owners is None:
            self.owners = np.repeat(np.arange(len(self.counts), dtype=np.int32), np.diff(self.below.astype(np.int64)))
        return self.owners[np.minimum(point, len(self.owners) - 1)]


def _settle(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lanes that must send their top 32 bits. A span that crosses a multiple of 2^32 is cut there first."""
    narrow = span <= _LOW32
    crosses = narrow & (((low ^ (low + span - np.uint64(1))) >> _U32) != 0)
    span = np.where(crosses, (~low + np.uint64(1)) & _LOW32, span)
    return np.flatnonzero(narrow), span


def encode_ids(ids: np.ndarray) -> bytes:
    """Code token ids (each below ``ID_LIMIT``) into one self-contained block."""
    ids = np.ascontiguousarray(ids, dtype=np.int64)
    if len(ids) and (ids.min() < 0 or ids.max() >= ID_LIMIT):
        raise ValueError(f"token ids must lie between 0 and {ID_LIMIT - 1}")
    crc = zlib.crc32(ids.astype("<u4").tobytes())
    if not len(ids):
        return _HEADER.pack(_MAGIC, 0, 0, 0, 0, crc)
    lanes = max(1, min(LANES, len(ids) // STEPS_AT_LEAST))
    steps = -(-len(ids) // lanes)
    vocabulary = int(ids.max()) + 1
    rows = np.ascontiguousarray(np.concatenate((ids, np.zeros(lanes * steps - len(ids), np.int64))).reshape(lanes, steps).T)
    model = _Model(vocabulary, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    out_lane, out_word = [], []
    for now in rows:
        two, one, share_two, share_one, rest = model.predict()
        start = rest * model.below[now] + share_two * (now > two) + share_one * (now > one)
        width = rest * (model.below[now + 1] - model.below[now]) + share_two * (now == two) + share_one * (now == one)
        unit = span >> model.total_bits
        low, span = low + unit * start, unit * width
        sent, span = _settle(low, span)
        out_lane.append(sent)
        out_word.append((low[sent] >> _U32).astype("<u4"))
        low[sent] <<= _U32
        span[sent] <<= _U32
        model.learn(now)
    out_lane.append(np.arange(lanes))
    out_word.append(((low + _LOW32) >> _U32).astype("<u4"))
    lane, words = np.concatenate(out_lane), np.concatenate(out_word)
    sizes = np.bincount(lane, minlength=lanes).astype("<u4")
    words = words[np.argsort(lane, kind="stable")]
    return _HEADER.pack(_MAGIC, len(ids), vocabulary, lanes, len(words), crc) + sizes.tobytes() + words.tobytes()


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of one block as unsigned 32-bit integers; damage raises ValueError."""
    if len(block) < _HEADER.size:
        raise ValueError("token block is cut short")
    magic, count, vocabulary, lanes, n_words, crc = _HEADER.unpack_from(block)
    if magic != _MAGIC or len(block) != _HEADER.size + 4 * (lanes + n_words) or (count > 0) != (lanes > 0):
        raise ValueError("not a whole token block")
    if not count:
        return np.zeros(0, np.uint32)
    sizes = np.frombuffer(block, "<u4", lanes, _HEADER.size).astype(np.int64)
    words = np.concatenate((np.frombuffer(block, "<u4", n_words, _HEADER.size + 4 * lanes), [0])).astype(np.uint64)
    if sizes.sum() != n_words:
        raise ValueError("damaged token block")
    end = np.cumsum(sizes)
    at = end - sizes
    code = (words[at] << _U32) | np.where(at + 1 < end, words[at + 1], np.uint64(0))
    at = at + 2
    model = _Model(vocabulary, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    rows = np.empty((-(-count // lanes), lanes), np.int64)
    last = np.uint64((1 << int(model.total_bits)) - 1)
    for now in rows:
        two, one, share_two, share_one, rest = model.predict()
        unit = span >> model.total_bits
        point = np.minimum((code - low) // unit, last)
        now[:] = _find(model, point, two, one, share_two, share_one, rest)
        start = rest * model.below[now] + share_two * (now > two) + share_one * (now > one)
        width = rest * (model.below[now + 1] - model.below[now]) + share_two * (now == two) + share_one * (now == one)
        low, span = low + unit * start, unit * width
        sent, span = _settle(low, span)
        here = at[sent]
        low[sent] <<= _U32
        span[sent] <<= _U32
        code[sent] = (code[sent] << _U32) | np.where(here < end[sent], words[np.minimum(here, n_words)], np.uint64(0))
        at[sent] += 1
        model.learn(now)
    ids = rows.T.reshape(-1)[:count].astype("<u4")
    if zlib.crc32(ids.tobytes()) != crc:
        raise ValueError("token block fails its checksum")
    return ids


def _find(model, point, two, one, share_two, share_one, rest) -> np.ndarray:
    """The id whose part of the mixed distribution holds each point."""
    below = model.below
    start_two = rest * below[two] + share_one * (two > one)
    start_one = rest * below[one] + share_two * (one > two)
    past_two = point - start_two  # wraps to a huge value where the point lies before it
    past_one = point - start_one
    part_two = rest * (below[two + 1] - below[two]) + share_two
    part_one = rest * (below[one + 1] - below[one]) + share_one
    found = np.where(past_two < part_two, two, one).astype(np.int64)
    open_ = np.flatnonzero((past_two >= part_two) & (past_one >= part_one))
    point, two, one = point[open_], start_two[open_], start_one[open_]
    plain = point - share_two[open_] * (point > two) - share_one[open_] * (point > one)
    # Exact: both numbers lie far below 2^53.
    found[open_] = model.owner((plain / rest[open_]).astype(np.int64))
    return found
