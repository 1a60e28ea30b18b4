"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

All new words of a block lie in one flat array of symbols.  In each round the
rank of every neighbouring pair is known, each word merges every occurrence of
its lowest-ranked pair, and only pairs beside a merge are looked up again, by
binary search over the sorted pair keys.  Words come from the split pattern of
the tokenizer file; its special tokens are cut out of the text first, as the
tokenizers library does.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.chunk_encoder import ChunkEncoder, ragged_take
from sparkrec.llm.text_arrays import text_blocks

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE = "\t\n\v\f\r "
NO_PAIR = np.int64(1) << 40
#: Words up to this many bytes share merge rounds; each longer one has its own.
SHARED_ROUNDS_BYTES = 48


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCoder:
    """Vocabulary and merges of a byte-level tokenizer file as arrays."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        to_byte = byte_alphabet()
        vocab = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*vocab.values(), *special.values()])
        as_bytes = [b""] * size
        for token, i in vocab.items():
            as_bytes[i] = bytes(to_byte[c] for c in token)
        for token, i in special.items():
            as_bytes[i] = token.encode()
        self.byte_id = np.zeros(256, np.int64)
        for c, b in to_byte.items():
            self.byte_id[b] = vocab[c]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.size = size
        keys = left * size + right
        self.rank_of_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of_key]
        self.token_bytes = np.frombuffer(b"".join(as_bytes), np.uint8)
        self.token_length = np.array([len(b) for b in as_bytes], np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.special = special
        names = sorted(map(regex.escape, special), key=len, reverse=True)
        self.special_split = regex.compile("(" + "|".join(names) + ")") if names else None

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_of_key[at], NO_PAIR)

    def _merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the bytes of many non-empty words to ids, in rounds."""
        symbols = self.byte_id[data]
        lengths = lengths.copy()
        ranks = np.full(len(symbols), NO_PAIR)
        ranks[:-1] = self._ranks(symbols[:-1], symbols[1:])
        ranks[np.cumsum(lengths) - 1] = NO_PAIR  # the last symbol of a word has no partner
        while True:
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(ranks, starts)
            hits = np.flatnonzero((ranks == np.repeat(lowest, lengths)) & (ranks < NO_PAIR))
            if not len(hits):
                return symbols, lengths
            # In a run such as a a a the pairs overlap: take every second one.
            opens = np.concatenate([[True], np.diff(hits) != 1])
            run_start = np.maximum.accumulate(np.where(opens, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run_start) % 2 == 0]
            word = np.searchsorted(starts, hits, side="right") - 1
            symbols[hits] = self.merged[ranks[hits]]
            last = ranks[hits + 1] == NO_PAIR
            last &= hits + 1 == (starts + lengths - 1)[word]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            lengths -= np.bincount(word, minlength=len(lengths))
            symbols, ranks = symbols[keep], ranks[keep]
            at = hits - np.arange(len(hits))  # where the merged symbols are now
            ranks[at[last]] = NO_PAIR
            changed = at[~last]
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
            before = at[at > (np.cumsum(lengths) - lengths)[word]] - 1
            ranks[before] = self._ranks(symbols[before], symbols[before + 1])

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and the number of ids of each; a special token is a word of one id."""
        special = [(i, self.special[w]) for i, w in enumerate(words) if w in self.special]
        words = [w.encode() for w in words]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        found = [(np.array([i]), np.array([token]), np.array([1])) for i, token in special]
        sizes[[i for i, _ in special]] = 0
        short = np.flatnonzero((sizes > 0) & (sizes <= SHARED_ROUNDS_BYTES))
        groups = [short] * bool(len(short)) + [np.array([i]) for i in np.flatnonzero(sizes > SHARED_ROUNDS_BYTES)]
        for group in groups:
            data = np.frombuffer(b"".join([words[i] for i in group]), np.uint8)
            ids, lengths = self._merge(data, sizes[group])
            found.append((group, ids, lengths))
        counts = np.zeros(len(words), np.int64)
        for group, _, lengths in found:
            counts[group] = lengths
        starts = np.cumsum(counts) - counts
        out = np.zeros(int(counts.sum()), np.int32)
        for group, ids, lengths in found:
            out[ragged_take(starts[group], lengths)] = ids
        return out, counts

    def _words(self, chunks: list[str]) -> tuple[list[str], np.ndarray]:
        """Words of all chunks in a row and how many each chunk has.

        A chunk that opens with white space and ends with another character can
        follow such a chunk without changing any split: all are split in one go.
        """
        words = WORD.findall("".join(chunks))
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        ends = np.cumsum(np.fromiter(map(len, chunks), np.int64, len(chunks)))
        return words, np.diff(np.searchsorted(word_ends, ends, side="right"), prepend=0)

    def encode_many(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks in a row and the number of ids of each chunk."""
        texts = [c.decode() for c in chunks]
        joined = [t[0] in SPACE and not t[-1].isspace() and not any(s in t for s in self.special) for t in texts]
        order = np.argsort(np.logical_not(joined), kind="stable")
        together = int(np.sum(joined))
        words, counts = self._words([texts[i] for i in order[:together]])
        counts = counts.tolist()
        for i in order[together:]:  # the first or last chunk of a text, or one with a special token
            text, before = texts[i], len(words)
            for part in self.special_split.split(text) if self.special_split else [text]:
                words.extend([part] if part in self.special else WORD.findall(part))
            counts.append(len(words) - before)
        known: dict[str, int] = {}
        code = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
        ids, lengths = self.encode_words(list(known))
        each = lengths[code]
        ends = np.concatenate([[0], np.cumsum(each)])
        stop = np.cumsum(counts, dtype=np.int64)
        start = stop - np.array(counts, np.int64)
        back = np.argsort(order)
        first, sizes = ends[start][back], (ends[stop] - ends[start])[back]
        return ids[ragged_take((np.cumsum(lengths) - lengths)[code], each)][ragged_take(first, sizes)], sizes

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of the tokens in a row."""
        return self.token_bytes[ragged_take(self.token_start[ids], self.token_length[ids])].tobytes()


@functools.lru_cache(maxsize=2)
def coder(tokenizer_file: str) -> tuple[BytePairCoder, ChunkEncoder]:
    """A worker's coder and its store of encoded chunks, kept between tasks."""
    own = BytePairCoder(tokenizer_file)
    return own, ChunkEncoder(own.encode_many)


def encode_texts(texts: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode the ids again.

    Returns per row: the key, ``n_tokens``, ``ids`` (binary, little-endian
    unsigned 32-bit integers) and ``decoded``.  A null text counts as empty and
    gives no ids; repeated rows and null keys are kept; other columns are left
    out.  The tokenizer file must be readable on the executors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, encoder = coder(tokenizer_file)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                ids, lengths, _ = encoder.encode(block.column("text"))
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                ranges = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
                packed = ids.astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("key"),
                        pa.array(lengths),
                        pa.array([packed[a:b].tobytes() for a, b in ranges], pa.binary()),
                        pa.array([own.decode(ids[a:b]).decode("utf-8", "replace") for a, b in ranges], pa.string()),
                    ],
                    ["key", "n_tokens", "ids", "decoded"],
                )

    source = texts.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, n_tokens bigint, ids binary, decoded string").withColumnRenamed("key", key)
