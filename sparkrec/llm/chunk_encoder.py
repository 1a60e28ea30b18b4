"""Encode whole texts by way of their distinct chunks.

A chunk is a run of white space with the run of other characters after it.
The split patterns of byte-level and word-level BPE never form a token across
the end of such a chunk, so the ids of a text are the ids of its chunks in a
row.  Most chunks repeat: each distinct one is encoded once per worker and then
looked up by a 64-bit hash.  The store starts anew when it is full, which
bounds a worker's memory.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from sparkrec.llm.text_arrays import flat_bytes, hash_ranges

STORE_CHUNKS = 1_000_000
ASCII_SPACE = np.array([b in b"\t\n\v\f\r " for b in range(256)])
SENTENCE_MARK = np.array([b in b".!?" for b in range(256)])

#: Encodes many chunks: ids of all in a row, and how many ids each has.
EncodeMany = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the ranges that begin at ``starts``, one after another."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shift, lengths) + np.arange(int(lengths.sum()))


def ends_wide_space(data: np.ndarray) -> np.ndarray:
    """Positions of the last byte of white space beyond ASCII (U+0085, U+00A0, U+1680, U+2000-3000)."""
    found = []
    for lead in (0xC2, 0xE1, 0xE2, 0xE3):
        at = np.flatnonzero(data == lead)
        size = 2 if lead == 0xC2 else 3
        for i in at[at + size <= len(data)]:
            if bytes(data[i : i + size]).decode("utf-8", "replace").isspace():
                found.append(i + size - 1)
    return np.array(found, np.int64)


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks begin: at each text, and at white space after another character."""
    space = ASCII_SPACE[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = space[1:] & ~space[:-1]
    begins[ends_wide_space(data) + 1] = False
    begins[offsets] = True
    begins[-1] = False
    return np.flatnonzero(begins)


class ChunkEncoder:
    """Texts to ids, with the positions where a sentence ends."""

    def __init__(self, encode_many: EncodeMany, store_chunks: int = STORE_CHUNKS):
        self.encode_many = encode_many
        self.store_chunks = store_chunks
        self._clear()

    def _clear(self) -> None:
        # Two sorted tables of hashes: the small one takes new chunks and is merged into the other at times.
        self.tables = [(np.zeros(0, np.uint64), np.zeros(0, np.int64)) for _ in range(2)]
        self.ids = np.zeros(1 << 16, np.int32)
        self.used = 0
        self.starts = np.zeros(1 << 16, np.int64)
        self.lengths = np.zeros(1 << 16, np.int32)
        self.ends_sentence = np.zeros(1 << 16, bool)
        self.known = 0

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        codes = np.full(len(hashes), -1, np.int64)
        for keys, values in self.tables:
            if len(keys):
                at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                codes = np.where(keys[at] == hashes, values[at], codes)
        return codes

    def _learn(self, hashes: np.ndarray, chunks: list[bytes], ends: np.ndarray) -> None:
        ids, lengths = self.encode_many(chunks)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.known + len(chunks) > len(self.starts):
            self.starts, self.lengths, self.ends_sentence = (
                np.concatenate([a, np.zeros_like(a)]) for a in (self.starts, self.lengths, self.ends_sentence)
            )
        new = slice(self.known, self.known + len(chunks))
        self.ids[self.used : self.used + len(ids)] = ids
        self.starts[new] = self.used + np.cumsum(lengths) - lengths
        self.lengths[new] = lengths
        self.ends_sentence[new] = ends
        (old, old_codes), (few, few_codes) = self.tables
        few, few_codes = _merged(few, few_codes, hashes, np.arange(new.start, new.stop))
        if len(few) * 8 > len(old):
            old, old_codes = _merged(old, old_codes, few, few_codes)
            few, few_codes = few[:0], few_codes[:0]
        self.tables = [(old, old_codes), (few, few_codes)]
        self.used += len(ids)
        self.known = new.stop

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, the number of ids of each text, and where in the row sentences end.

        A null text counts as empty.
        """
        data, offsets = flat_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64), np.zeros(0, np.int64)
        if self.known > self.store_chunks:
            self._clear()
        starts = chunk_starts(data, offsets)
        stops = np.append(starts[1:], len(data))
        which, hashes = pd.factorize(hash_ranges(data, starts, stops))
        codes = self._find(hashes)
        new = np.flatnonzero(codes < 0)
        if len(new):
            first = np.empty(len(hashes), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            at = first[new]
            raw = data.tobytes()
            self._learn(
                hashes[new], [raw[a:b] for a, b in zip(starts[at].tolist(), stops[at].tolist())], SENTENCE_MARK[data[stops[at] - 1]]
            )
            codes[new] = np.arange(self.known - len(new), self.known)
        codes = codes[which]
        lengths = self.lengths[codes].astype(np.int64)
        ids = self.ids[ragged_take(self.starts[codes], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(ends[np.searchsorted(starts, offsets)]), ends[1:][self.ends_sentence[codes]]


def _merged(keys: np.ndarray, values: np.ndarray, more: np.ndarray, more_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, values = np.concatenate([keys, more]), np.concatenate([values, more_values])
    order = np.argsort(keys, kind="stable")
    return keys[order], values[order]


@functools.lru_cache(maxsize=2)
def library_encoder(tokenizer_file: str) -> ChunkEncoder:
    """A worker's encoder over the tokenizers library, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_many(chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in tokenizer.encode_batch_fast([c.decode() for c in chunks], add_special_tokens=False)]
        return np.array(list(chain.from_iterable(found)), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    return ChunkEncoder(encode_many)
