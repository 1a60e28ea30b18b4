"""Collocations of two and three words by Toivonen's sampling algorithm.

A sample of the documents proposes phrases, at a lowered count.  One pass over all
documents then counts the proposals and their negative border exactly.  The border
holds every phrase that is no proposal while all shorter phrases in it are.  A
frequent phrase on the border is a failure: it may be part of frequent phrases that
nobody counted.  Then the frequent phrases join the proposals, and another pass counts what
that newly admits, until no failure is left.  So a poor sample costs passes, never
phrases.

The border is far too large to list, so tasks decide for each phrase they meet whether
it is counted.  They know the proposals from a bit array of fixed size.  Its
rare false hits only cause some more counting.  Phrases are counted by 64-bit codes
that include their language, and a last pass looks up the words of the frequent ones.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.llm.text_arrays import LOWER_BYTES, Words, flat_bytes, hash_ranges, mix, text_blocks

#: Share of the documents that proposes phrases, and the part of the expected count that a proposal needs there.
SAMPLE_SHARE = 0.25
LOWERED = 0.8
#: Bits for the proposals, as a power of two: 8 MB, whatever the corpus holds.
FILTER_BITS = 26
#: Parts in which the phrases of a language are ranked first.
LANGUAGE_PARTS = 64
#: Codes that a task gathers before it counts them.
GATHERED = 2_000_000

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
CUT = np.array([b in PIECE_ENDS for b in range(256)])
WORD = np.array([b not in PIECE_ENDS + b" \t" for b in range(256)])

LANGUAGE, WORDS, PAIR, TRIPLE = range(4)
COUNTS = "size tinyint, code bigint, n bigint"
NAMES = "size tinyint, code bigint, first bigint, last bigint, name string"


class Proposals:
    """A set of phrase codes as two bits each; holds all its members and a few others."""

    def __init__(self, phrases: DataFrame):
        ends = F.array(F.shiftrightunsigned("code", 64 - FILTER_BITS), F.col("code").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)))
        bits = phrases.select(F.explode(ends).alias("bit")).groupBy(F.shiftright("bit", 6).alias("cell")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
        self.cells = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        self.cells[bits.column("cell").to_numpy()] = bits.column("bits").to_numpy()

    def has(self, codes: np.ndarray) -> np.ndarray:
        found = np.ones(len(codes), bool)
        for bit in (codes >> np.uint64(64 - FILTER_BITS), codes & np.uint64((1 << FILTER_BITS) - 1)):
            found &= (self.cells[bit >> np.uint64(6)] >> (bit & np.uint64(63)).view(np.int64)) & 1 == 1
        return found


class Phrases:
    """Codes of the words, pairs and triples of some texts; pair i starts at word i, and so does triple i."""

    def __init__(self, part: pa.RecordBatch):
        data, offsets = flat_bytes(part.column("text"))
        self.data = LOWER_BYTES[data]
        words = self.found = Words(self.data, offsets, WORD)
        languages, bounds = flat_bytes(part.column("lang"))
        self.languages = mix(hash_ranges(languages, bounds[:-1], bounds[1:]))
        self.words = mix(words.hashes + self.languages[words.text] * np.uint64(31))
        piece = np.cumsum(CUT[self.data], dtype=np.int64)[words.starts]
        self.joined = np.zeros(len(self.words), bool)  # to the next word
        self.joined[:-1] = (piece[1:] == piece[:-1]) & (words.text[1:] == words.text[:-1])
        after = np.roll(self.words, -1)
        self.pairs = mix(self.words * np.uint64(0xD6E8FEB86659FD93) + after)
        self.triples = mix(self.pairs * np.uint64(31) + np.roll(self.pairs, -1))

    def admitted(self, proposals: Proposals | None) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs and triples have all their shorter phrases among the proposals."""
        if proposals is None:
            return np.zeros(len(self.words), bool), np.zeros(len(self.words), bool)
        word = proposals.has(self.words)
        pair = self.joined & word & np.roll(word, -1)
        proposed = pair.copy()
        proposed[pair] = proposals.has(self.pairs[pair])
        return pair, proposed & np.roll(proposed, -1)


def _batches(size: int, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
    codes = np.sort(codes)
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    n = np.diff(np.append(first, len(codes)))
    for a in range(0, len(first), 1 << 20):
        part = codes[first[a : a + (1 << 20)]].view(np.int64)
        yield pa.record_batch({"size": np.full(len(part), size, np.int8), "code": part, "n": n[a : a + (1 << 20)]})


def _counted(texts: DataFrame, chosen: Callable[[Phrases], dict[int, np.ndarray]]) -> DataFrame:
    """How often every phrase code that ``chosen`` returns occurs: size, code, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part in text_blocks(batch, "text"):
                for size, codes in chosen(Phrases(part)).items():
                    gathered.setdefault(size, []).append(codes)
                    if sum(map(len, gathered[size])) >= GATHERED:
                        yield from _batches(size, np.concatenate(gathered.pop(size)))
        for size, parts in gathered.items():
            if sum(map(len, parts)):
                yield from _batches(size, np.concatenate(parts))

    return texts.mapInArrow(count, COUNTS).groupBy("size", "code").agg(F.sum("n").alias("n"))


def _names(texts: DataFrame, frequent: object) -> DataFrame:
    """The first and last part of every frequent pair and triple, and the text of words and languages."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [np.zeros(0, np.uint64)] * 4
        for batch in batches:
            for part in text_blocks(batch, "text"):
                phrases = Phrases(part)
                found, rows = phrases.found, phrases.joined
                triples = rows & np.roll(rows, -1)
                last = {PAIR: np.roll(phrases.words, -1), TRIPLE: np.roll(phrases.pairs, -1)}
                first = {PAIR: phrases.words, TRIPLE: phrases.pairs, WORDS: phrases.languages[found.text]}
                for size, codes, use in (
                    (LANGUAGE, phrases.languages, None), (WORDS, phrases.words, None), (PAIR, phrases.pairs, rows), (TRIPLE, phrases.triples, triples)
                ):
                    at = np.arange(len(codes)) if use is None else np.flatnonzero(use)
                    if size != LANGUAGE:
                        at = at[frequent.value.has(codes[at])]
                    new, index = np.unique(codes[at], return_index=True)
                    fresh = ~np.isin(new, known[size], assume_unique=True)
                    new, at = new[fresh], at[index[fresh]]
                    if not len(new):
                        continue
                    known[size] = np.concatenate([known[size], new])
                    if size == LANGUAGE:
                        name = part.column("lang").take(pa.array(at)).cast(pa.string())
                    elif size == WORDS:
                        name = pa.array([phrases.data[a:b].tobytes() for a, b in zip(found.starts[at], (found.starts + found.lengths)[at])], pa.binary()).cast(pa.string())
                    else:
                        name = pa.nulls(len(new), pa.string())
                    nothing = np.zeros(len(new), np.int64)
                    yield pa.record_batch({
                        "size": np.full(len(new), size, np.int8), "code": new.view(np.int64),
                        "first": first[size][at].view(np.int64) if size in first else nothing,
                        "last": last[size][at].view(np.int64) if size in last else nothing, "name": name,
                    })

    return texts.mapInArrow(look_up, NAMES).groupBy("size", "code").agg(*(F.first(c).alias(c) for c in ("first", "last", "name")))


def count_phrases(texts: DataFrame, folder: str, min_count: int) -> DataFrame:
    """Exact counts of all phrases of up to three words that occur ``min_count`` times, and of all words of a language.

    ``texts`` has lang and text, without nulls.  Returns size, code and n.
    """
    spark = texts.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    def all_pairs(phrases: Phrases) -> dict[int, np.ndarray]:
        return {WORDS: phrases.words, PAIR: phrases.pairs[phrases.joined]}

    lowered = max(2, int(LOWERED * SAMPLE_SHARE * min_count))
    proposed = stored(_counted(texts.sample(SAMPLE_SHARE, seed=1), all_pairs).where(F.col("n") >= lowered).select("size", "code"), "proposals-0")
    before = spark.sparkContext.broadcast(None)
    frequent, turn = None, 0
    while True:
        now = spark.sparkContext.broadcast(Proposals(proposed))

        def newly_admitted(phrases: Phrases, now=now, before=before, first=turn == 0) -> dict[int, np.ndarray]:
            (pair, triple), (old_pair, old_triple) = phrases.admitted(now.value), phrases.admitted(before.value)
            codes = {PAIR: phrases.pairs[pair & ~old_pair], TRIPLE: phrases.triples[triple & ~old_triple]}
            if first:
                codes |= {LANGUAGE: phrases.languages[phrases.found.text], WORDS: phrases.words}
            return codes

        found = stored(_counted(texts, newly_admitted).where((F.col("n") >= min_count) | (F.col("size") == LANGUAGE)), f"counts-{turn}")
        frequent = found if frequent is None else frequent.unionByName(found)
        failures = found.where(F.col("size").isin(WORDS, PAIR)).select("size", "code").join(proposed, ["size", "code"], "left_anti")
        failures = stored(failures, f"failures-{turn}")
        if failures.isEmpty():
            return frequent
        proposed, before, turn = proposed.unionByName(failures), now, turn + 1


def _association(a: str, left: str, right: str) -> Column:
    """floor(1000000 a a / (left right)) in exact arithmetic."""
    def whole(name: str) -> str:
        return f"cast({name} as decimal(19, 0))"
    return F.expr(f"cast({whole(a)} * {whole(a)} * 1000000 as decimal(38, 0)) div cast({whole(left)} * {whole(right)} as decimal(38, 0))")


def find_collocations(
    documents: DataFrame, folder: str, min_count: int = 10, top: int = 2000, covered_percent: int = 50, text: str = "text", language: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of two or three words of each language whose words most belong together.

    Returns lang, rank, phrase, a (its count), l and r (counts of its two parts), n (words of
    the language) and score = floor(1000000 a a / (l r)).  A triple is cut where that
    score is lowest.  A pair gives way to a triple that covers at least
    ``covered_percent`` percent of its occurrences.  Words are what spaces and tabs
    separate, in lower case (A-Z only), and phrases do not cross ``.,;:!?`` or line ends.

    Null texts count as empty, a null language as ``und``.  Repeated rows count
    once each, other columns are left out, and an empty table has no phrases.
    ``folder`` takes the counts and must be shared.
    """
    texts = documents.select(
        F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
    )
    counts = count_phrases(texts, folder, min_count)
    wanted = texts.sparkSession.sparkContext.broadcast(Proposals(counts))
    path = os.path.join(folder, "phrases")
    counts.join(_names(texts, wanted), ["size", "code"]).write.parquet(path)
    phrases = texts.sparkSession.read.parquet(path)

    def of(size: int, **names: str) -> DataFrame:
        return phrases.where(F.col("size") == size).select(*(F.col(old).alias(new) for new, old in names.items()))

    words = of(WORDS, code="code", language="first", word="name", count="n").join(of(LANGUAGE, language="code", lang="name", total="n"), "language")
    pairs = (
        of(PAIR, code="code", first="first", last="last", a="n")
        .join(words.select(F.col("code").alias("first"), "lang", F.col("total").alias("n"), F.col("word").alias("start"), F.col("count").alias("l")), "first")
        .join(words.select(F.col("code").alias("last"), F.col("word").alias("end"), F.col("count").alias("r")), "last")
        .select("code", "lang", "n", F.concat_ws(" ", "start", "end").alias("phrase"), "end", "a", "l", "r")
    )
    pairs.write.parquet(os.path.join(folder, "pairs"))
    pairs = texts.sparkSession.read.parquet(os.path.join(folder, "pairs"))
    triples = of(TRIPLE, first="first", last="last", a="n")
    longer = triples.select(F.explode(F.array("first", "last")).alias("code"), F.col("a").alias("longer")).groupBy("code").agg(F.max("longer").alias("longer"))
    cuts = (
        triples.join(pairs.select(F.col("code").alias("first"), "lang", "n", "phrase", F.col("l").alias("l1"), F.col("a").alias("l2")), "first")
        .join(pairs.select(F.col("code").alias("last"), "end", F.col("a").alias("r1"), F.col("r").alias("r2")), "last")
        .withColumns({"score1": _association("a", "l1", "r1"), "score2": _association("a", "l2", "r2")})
    )
    early = F.col("score1") <= F.col("score2")
    scored = pairs.join(longer, "code", "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))).select(
        "lang", "phrase", "a", "l", "r", "n", _association("a", "l", "r").alias("score")
    ).unionByName(cuts.select(
        "lang", F.concat_ws(" ", "phrase", "end").alias("phrase"), "a", F.when(early, F.col("l1")).otherwise(F.col("l2")).alias("l"),
        F.when(early, F.col("r1")).otherwise(F.col("r2")).alias("r"), "n", F.least("score1", "score2").alias("score"),
    ))
    # The best of each language are among the best of its parts, so no task sorts a whole language.
    part, best_first = F.pmod(F.xxhash64("phrase"), F.lit(LANGUAGE_PARTS)), (F.desc("score"), F.desc("a"), F.asc("phrase"))
    scored = scored.withColumn("part", part)
    for group in (["lang", "part"], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best_first))).where(F.col("rank") <= top)
    return scored.select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
