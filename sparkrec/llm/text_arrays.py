"""Texts of an Arrow batch as flat byte arrays, and word hashes over them.

Everything works on whole blocks of texts at once, so no Python loop runs over
words.  A block holds at most ``BLOCK_BYTES`` unless one text alone is longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A task needs some 60 times this memory to hash the words of a block.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the len + 1 offsets between them; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    values = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return values[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_blocks(sizes: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into ranges whose sizes add up to at most ``limit``; a larger row stands alone."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield start, stop
        start = stop


def text_blocks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts together stay within the block size."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    for start, stop in row_blocks(sizes):
        yield batch.slice(start, stop - start)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the public splitmix64 generator)."""
    z = values + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < length:
        size = max(length, BLOCK_BYTES + 1)
        full = np.full(size, _BASE)
        full[0] = 1
        inverse = np.full(size, _BASE_INVERSE)
        inverse[0] = 1
        tables = np.multiply.accumulate(full), np.multiply.accumulate(inverse)
        if size > BLOCK_BYTES + 1:  # one very long text: do not keep its tables
            return tables
        _powers, _inverses = tables
    return _powers, _inverses


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes; equal bytes give equal hashes wherever they stand."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


class Words:
    """Words of a block: hash of each word and the range of words of each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray):
        inside = np.empty(len(data) + 1, bool)
        inside[:-1] = in_word[data]
        inside[-1] = False
        before = np.empty(len(data) + 1, bool)
        before[0] = False
        before[1:] = inside[:-1]
        cuts = offsets[1:-1]
        open_cut = cuts[inside[cuts] & before[cuts]]  # a word may not reach into the next text
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(before & ~inside)
        if len(open_cut):
            open_cut = np.unique(open_cut)
            starts = np.sort(np.concatenate([starts, open_cut]))
            ends = np.sort(np.concatenate([ends, open_cut]))
        self.hashes = hash_ranges(data, starts, ends)
        self.starts, self.lengths = starts, ends - starts
        self.bounds = np.searchsorted(starts, offsets)  # words of text i: bounds[i] to bounds[i + 1]
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.bounds))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``size`` words and its text; a shorter text gives one run of all its words."""
        count = np.diff(self.bounds)
        runs = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
        text = np.repeat(np.arange(len(count)), runs)
        first = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + self.bounds[:-1][text]
        last = self.bounds[1:][text]
        total = np.zeros(len(text), np.uint64)
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        factor = 1
        short = (count < size).any()
        for k in range(size):
            factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
            part = padded[first + k] * np.uint64(factor)
            total += np.where(first + k < last, part, np.uint64(0)) if short else part
        return mix(total), text


#: Letters, digits and everything beyond ASCII belong to words.
WORD_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
#: Everything but white space and control characters.
NONSPACE_BYTES = np.array([b > 32 and b != 127 for b in range(256)])
#: Each byte with A-Z in lower case.
LOWER_BYTES = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
