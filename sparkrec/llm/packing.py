"""Order-preserving packing of documents into fixed token windows.

The documents of a partition form one stream of tokens in their given order.
Dynamic programming chooses where windows end so that padding plus penalties
for cutting inside a document is least.  A window may end after a document
(free), after a sentence (cheap) or, where sentences are long, at a grid of
further points (dearer).  With ``best[j]`` the least cost of the stream up to
point j,

    best[j] = min over i within reach of (best[i] + position[i]) + size - position[j] + penalty[j],

so the minimum slides over a window of points and a monotone queue finds every
transition in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.bpe import coder
from sparkrec.llm.text_arrays import text_blocks

WINDOW = 1024
#: Tokens of padding that a cut at a sentence end, or at a further point, is worth avoiding.
SENTENCE_PENALTY = 4
FURTHER_PENALTY = 12
#: Longest stretch of tokens without a point where a window may end.
GRID = 24
#: Each partition numbers its windows from its own multiple of this.
WINDOWS_PER_PARTITION = 1 << 36


def choose_cuts(points: np.ndarray, penalties: np.ndarray, size: int) -> np.ndarray:
    """Ends of the windows of least cost over points that start at 0 and lie at most ``size`` apart."""
    position, penalty = points.tolist(), penalties.tolist()
    came_from = [0] * len(position)
    queue = deque([(position[0], position[0], 0)])  # least (best + position) first, with its position and point
    for j in range(1, len(position)):
        here = position[j]
        while here - queue[0][1] > size:
            queue.popleft()
        value, _, i = queue[0]
        came_from[j] = i
        value += size + penalty[j]  # best[j] + position[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
    cuts, j = [], len(position) - 1
    while j > 0:
        cuts.append(position[j])
        j = came_from[j]
    return np.array(cuts[::-1], np.int64)


def cut_points(doc_ends: np.ndarray, sentence_ends: np.ndarray, grid: int) -> tuple[np.ndarray, np.ndarray]:
    """All points where a window may end, with the penalty of each; never more than ``grid`` apart."""
    natural = np.union1d(np.concatenate([[0], doc_ends]), sentence_ends).astype(np.int64)
    gaps = np.diff(natural)
    extra = (gaps - 1) // grid
    at = np.repeat(natural[:-1], extra)
    step = np.arange(len(at)) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    points = np.union1d(natural, at + step * grid)
    penalties = np.full(len(points), FURTHER_PENALTY)
    penalties[np.searchsorted(points, natural)] = SENTENCE_PENALTY
    penalties[np.searchsorted(points, doc_ends)] = 0
    return points, penalties


class _Stream:
    """Tokens that are not in a finished window yet, and the documents they belong to."""

    def __init__(self, size: int):
        self.size = size
        self.ids = np.zeros(0, np.int32)
        self.sentence_ends = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)  # tokens left of each document
        self.totals = np.zeros(0, np.int64)  # tokens of the whole document
        self.keys: list = []

    def add(self, keys: list, ids: np.ndarray, lengths: np.ndarray, sentence_ends: np.ndarray) -> None:
        self.sentence_ends = np.concatenate([self.sentence_ends, sentence_ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.totals = np.concatenate([self.totals, lengths])
        self.keys = self.keys + keys

    def take(self, everything: bool) -> tuple[dict[str, list | np.ndarray], int]:
        """Pieces of the finished windows and how many windows those are; the last window stays open unless ``everything``."""
        ends = np.cumsum(self.lengths)
        cuts = choose_cuts(*cut_points(ends, self.sentence_ends, min(GRID, self.size)), self.size)
        if not everything:
            cuts = cuts[:-1]
        done = int(cuts[-1]) if len(cuts) else 0
        stops = np.union1d(ends[ends <= done], cuts)
        starts = np.concatenate([[0], stops[:-1]]).astype(np.int64)[: len(stops)]
        doc = np.searchsorted(ends, starts, side="right")
        window = np.searchsorted(cuts, starts, side="right")
        window_start = np.concatenate([[0], cuts])[window]
        packed = self.ids.astype("<u4")
        pieces = {
            "key": [self.keys[d] for d in doc.tolist()],
            "start": starts - (ends - self.totals)[doc],
            "length": stops - starts,
            "doc_tokens": self.totals[doc],
            "window": window,
            "offset": starts - window_start,
            "ids": [packed[a:b].tobytes() for a, b in zip(starts.tolist(), stops.tolist())],
        }
        first = int(np.searchsorted(ends, done, side="right"))
        self.ids = self.ids[done:]
        self.sentence_ends = self.sentence_ends[self.sentence_ends > done] - done
        self.lengths = np.diff(np.concatenate([[done], ends[first:]]))
        self.totals, self.keys = self.totals[first:], self.keys[first:]
        return pieces, len(cuts)


def pack_documents(
    texts: DataFrame, tokenizer_file: str, end_id: int = 0, size: int = WINDOW, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack every document, its ids followed by ``end_id``, into windows of at most ``size`` tokens.

    Returns one row per piece: the key, ``start`` (tokens of the document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (within the
    window) and ``ids`` (binary, little-endian unsigned 32-bit integers).  Each
    partition packs its own rows in their order, with no shuffle, in memory
    bounded by a block of texts.  A null or empty text is its end id alone;
    repeated rows are packed as often as they occur; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = coder(tokenizer_file)
        stream = _Stream(size)
        next_window = TaskContext.get().partitionId() * WINDOWS_PER_PARTITION

        def emit(everything: bool) -> pa.RecordBatch:
            nonlocal next_window
            pieces, windows = stream.take(everything)
            pieces["sequence_id"] = pieces.pop("window") + next_window
            next_window += windows
            return pa.RecordBatch.from_arrays([pa.array(pieces[f.name], f.type) for f in fields], [f.name for f in fields])

        fields = []
        for batch in batches:
            fields = [batch.schema.field("key")] + [
                pa.field(n, pa.int64()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")
            ] + [pa.field("ids", pa.binary())]
            for block in text_blocks(batch, "text"):
                ids, lengths, sentence_ends = encoder.encode(block.column("text"))
                ends = np.cumsum(lengths)
                shifted = sentence_ends + np.searchsorted(ends, sentence_ends)  # an end id follows each document
                stream.add(block.column("key").to_pylist(), np.insert(ids, ends, end_id), lengths + 1, shifted)
                yield emit(False)
        if stream.keys:
            yield emit(True)

    source = texts.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    columns = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    return source.mapInArrow(run, f"key {kind}, {columns}").withColumnRenamed("key", key)
