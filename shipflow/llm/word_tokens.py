"""Tokenize texts by encoding each distinct word once.

For a vocabulary that drops white space and never joins words, the ids of a text are the
ids of its words in a row. Real text repeats its words, so a table from word to ids saves
most of the work. Other vocabularies are recognised by a probe and encode whole texts.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from shipflow.llm.words import hashed_words, text_bytes

#: Distinct words kept per process; the table starts afresh when it is full.
WORDS_KEPT = 1 << 21
_JOINED = 256
_PROBE = "a b  Don't\tstop,\nx\v1.5\f\rend "


class WordTokens:
    """Token ids of texts under one vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        whole = self.tokenizer.encode(_PROBE, add_special_tokens=False).ids
        parts = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in _PROBE.split()]
        self.by_word = whole == [i for part in parts for i in part]
        self._clear()

    def _clear(self) -> None:
        self.slots = 4 * WORDS_KEPT
        self.keys = np.zeros(self.slots, np.uint64)  # 0 marks a free slot
        self.rows = np.zeros(self.slots, np.int32)
        self.first = np.zeros(1, np.int64)  # where each row's ids begin; the last entry is the end
        self.ids = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's first id and the end. Null counts as empty."""
        if not self.by_word:
            coded = self.tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)
            sizes = [len(c.ids) for c in coded]
            ids = np.fromiter((i for c in coded for i in c.ids), np.int64, sum(sizes))
            return ids, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        words = hashed_words(texts, lower=False)
        keys = words.hashes | np.uint64(1)
        rows = self._find(keys)
        if (rows < 0).any():
            if len(self.first) > WORDS_KEPT:
                self._clear()
                rows = self._find(keys)
            missing = np.flatnonzero(rows < 0)
            _, at = np.unique(keys[missing], return_index=True)
            self._add(text_bytes(texts)[0], words.starts[missing[at]], words.ends[missing[at]], keys[missing[at]])
            rows[missing] = self._find(keys[missing])
        start = self.first[rows]
        sizes = self.first[rows + 1] - start
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.arange(total) + np.repeat(start - ends + sizes, sizes)]
        return ids, np.concatenate(([0], ends))[words.bounds]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each word, or -1."""
        at = (keys >> np.uint64(20)).astype(np.int64) % self.slots
        held = self.keys[at]
        rows = np.where(held == keys, self.rows[at], -1)
        going = np.flatnonzero((held != keys) & (held != 0))
        while len(going):
            at[going] = (at[going] + 1) % self.slots
            held = self.keys[at[going]]
            same = held == keys[going]
            rows[going[same]] = self.rows[at[going[same]]]
            going = going[~same & (held != 0)]
        return rows

    def _add(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> None:
        text = raw.tobytes()
        words = [text[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        if len(keys) + len(self.first) > self.slots // 2:  # one huge text with millions of new words
            self.slots = 4 * (len(keys) + len(self.first))
            old, old_rows = self.keys[self.keys != 0], self.rows[self.keys != 0]
            self.keys, self.rows = np.zeros(self.slots, np.uint64), np.zeros(self.slots, np.int32)
            self._place(old, old_rows)
        groups = [words[k : k + _JOINED] for k in range(0, len(words), _JOINED)]
        found, sizes = [self.ids], []
        for group, coded in zip(
            groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False), strict=True
        ):
            begins = np.cumsum([0] + [len(word) + 1 for word in group])
            offsets = np.array(coded.offsets, np.int64).reshape(-1, 2)[:, 0]
            found.append(np.array(coded.ids, np.int32))
            sizes.append(np.bincount(np.searchsorted(begins, offsets, "right") - 1, minlength=len(group)))
        self.ids = np.concatenate(found)
        rows = np.arange(len(words), dtype=np.int32) + np.int32(len(self.first) - 1)
        self.first = np.concatenate((self.first, self.first[-1] + np.cumsum(np.concatenate(sizes))))
        self._place(keys, rows)

    def _place(self, keys: np.ndarray, rows: np.ndarray) -> None:
        at = (keys >> np.uint64(20)).astype(np.int64) % self.slots
        left = np.arange(len(keys))
        while len(left):
            free = left[self.keys[at[left]] == 0]
            self.keys[at[free]] = keys[free]
            placed = free[self.keys[at[free]] == keys[free]]
            self.rows[at[placed]] = rows[placed]
            done = np.zeros(len(keys), bool)
            done[placed] = True
            left = left[~done[left]]
            at[left] = (at[left] + 1) % self.slots
