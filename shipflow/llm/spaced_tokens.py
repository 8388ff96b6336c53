"""Tokenize texts under vocabularies that keep white space, encoding each distinct unit once.

A unit begins at a space that follows something other than white space, and runs to the next such
space. Byte-level and piece vocabularies never join characters across that place, so the ids of a
text are the ids of its units in a row. Real text repeats its units, so most of the work is saved.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shipflow.llm.words import text_bytes

#: Text bytes to encode at a time: the ids and their indexes take many times as much.
TEXT_BYTES = 1 << 20
#: Distinct units and bytes remembered per process; beyond either, the memory starts afresh.
UNITS_KEPT = 1 << 20
BYTES_KEPT = 1 << 26
_JOINED = 128
#: The last two bytes of the white space beyond ASCII.
_WIDE_SPACE = np.array([0xC285, 0xC2A0, 0x9A80, *range(0x8080, 0x808B), 0x80A8, 0x80A9, 0x80AF, 0x819F])
_PROBE = "A b  Don't\tstop,\n x  　y 1.5\r\n  end é ü «a» "


def unit_edges(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the units of the texts begin, and the end. A space that ends a text stays with its last unit."""
    new = np.zeros(len(raw) + 1, bool)
    at = np.flatnonzero(raw[1:] == 32) + 1
    before = raw[at - 1]
    wide = np.flatnonzero(before >= 128)
    solid = before > 32
    solid[wide] = ~np.isin(raw[at[wide] - 2].astype(np.int64) << 8 | before[wide], _WIDE_SPACE)
    new[at[solid]] = True
    new[np.maximum(bounds[1:] - 1, 0)] = False
    new[bounds] = True
    return np.flatnonzero(new)


def ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``starts``, in a row."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class UnitMemory:
    """Rows of numbers for units of text, each with ``columns`` columns of any length."""

    def __init__(self, columns: int, units_kept: int = UNITS_KEPT) -> None:
        self.columns, self.units_kept = columns, units_kept
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.bytes = 0
        self.values = [np.zeros(0, np.int32) for _ in range(self.columns)]
        self.firsts = [np.zeros(1, np.int64) for _ in range(self.columns)]

    def find(self, raw: np.ndarray, edges: np.ndarray,
             learn: Callable[[list[bytes]], list[tuple[np.ndarray, np.ndarray]]]) -> np.ndarray:
        """The row of each unit; rows hold until the next call.

        ``learn`` takes the units not seen before and gives, for each column, the numbers of all
        units in a row and how many belong to each.
        """
        if len(self.rows) > self.units_kept or self.bytes > BYTES_KEPT:
            self._clear()
        buffers = [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(raw))]
        units = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers).dictionary_encode()
        letters, bounds = text_bytes(units.dictionary)
        letters, bounds = letters.tobytes(), bounds.tolist()
        distinct = [letters[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        rows = np.array([self.rows.get(unit, -1) for unit in distinct], np.int64)
        new = np.flatnonzero(rows < 0)
        if len(new):
            missing = [distinct[k] for k in new.tolist()]
            known = len(self.rows)
            self.rows.update(zip(missing, range(known, known + len(missing)), strict=True))
            self.bytes += sum(map(len, missing))
            rows[new] = np.arange(known, known + len(new))
            for k, (values, sizes) in enumerate(learn(missing)):
                self.values[k] = np.concatenate((self.values[k], values), dtype=np.int32)
                self.firsts[k] = np.concatenate((self.firsts[k], self.firsts[k][-1] + np.cumsum(sizes)))
        return rows[units.indices.to_numpy()]

    def sizes(self, column: int, rows: np.ndarray) -> np.ndarray:
        return self.firsts[column][rows + 1] - self.firsts[column][rows]

    def take(self, column: int, rows: np.ndarray) -> np.ndarray:
        """The numbers of the rows in a row."""
        return ragged(self.values[column], self.firsts[column][rows], self.sizes(column, rows))


def byte_level_letters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies, as character to byte.

    Visible characters of Latin-1 stand for themselves; the other bytes follow in order from 256.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class SpacedTokens:
    """Token ids of texts under one vocabulary file of the ``tokenizers`` library.

    A vocabulary that joins units, which a probe tells, encodes whole texts. With ``plain``, the
    strings of special tokens are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        letters, added = byte_level_letters(), self.tokenizer.get_added_tokens_decoder()
        #: The bytes of each token, where the vocabulary is a byte-level one.
        self.token_bytes = [b""] * (max(self.tokenizer.get_vocab().values()) + 1)
        for token, number in self.tokenizer.get_vocab().items():
            known = number not in added and all(letter in letters for letter in token)
            self.token_bytes[number] = bytes(letters[letter] for letter in token) if known else token.encode()
        self.lengths = np.array([len(token) for token in self.token_bytes])
        self.memory = UnitMemory(1)
        raw, bounds = text_bytes(pa.array([_PROBE]))
        edges = unit_edges(raw, bounds).tolist()
        parts = self._ids([raw[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)])[0]
        self.by_unit = np.array_equal(self._ids([_PROBE.encode()])[0], parts)

    def _ids(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        coded = self.tokenizer.encode_batch_fast([text.decode() for text in texts], add_special_tokens=False)
        rows = [one.ids for one in coded]
        return np.array([i for row in rows for i in row], np.int64), np.array([len(row) for row in rows], np.int64)

    def encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units in a row, and how many each has.

        Units between plain characters are encoded many at a time and told apart by their tokens' lengths.
        """
        joined = np.array([unit[:1] == b" " and 32 < unit[-1] < 128 for unit in units], bool) & self.by_unit
        order = np.argsort(~joined, kind="stable")
        some = int(joined.sum())
        first = [units[k] for k in order[:some]]
        ids = self._ids([b"".join(first[k : k + _JOINED]) for k in range(0, some, _JOINED)])[0]
        token_ends = np.cumsum(self.lengths[ids])
        unit_ends = np.cumsum([len(unit) for unit in first], dtype=np.int64)
        upto = np.searchsorted(token_ends, unit_ends)
        if some and (token_ends[-1] != unit_ends[-1] or (token_ends[upto] != unit_ends).any()):
            return self._ids(units)  # not a byte-level vocabulary
        other, other_sizes = self._ids([units[k] for k in order[some:]])
        sizes = np.concatenate((np.diff(upto + 1, prepend=0), other_sizes))
        back = np.argsort(order)
        return ragged(np.concatenate((ids, other)), (np.cumsum(sizes) - sizes)[back], sizes[back]), sizes[back]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's first id and the end. Null counts as empty."""
        raw, bounds = text_bytes(texts)
        edges = unit_edges(raw, bounds) if self.by_unit else np.unique(bounds)
        rows = self.memory.find(raw, edges, lambda units: [self.encode_units(units)])
        upto = np.concatenate(([0], np.cumsum(self.memory.sizes(0, rows))))
        return self.memory.take(0, rows), upto[np.searchsorted(edges, bounds)]
