"""Language-model scores by prediction by partial matching.

A trie of byte contexts, learnt from all training texts, predicts every byte
from the ``ORDER`` bytes before it.  A byte that never followed its context
escapes to the context without its first byte.  The escape probability grows with
the number of different bytes seen there, and bytes that the longer context could
have predicted are excluded further down.  The code length of a text is the sum
over its bytes.

The trie is a set of tables, one a level, with a row for every context and next
byte: the run of both as one integer.  Contexts of one level share their last
bytes with their parent's, so a level is the sum of the one below it.  Texts are
dealt into blocks of some megabytes.  A block asks for the runs and words it holds, each
is priced once for all blocks, and the block gets back only its own prices.  No
task holds the trie, however large the corpus is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrec.llm.chunk_encoder import ragged_take
from sparkrec.llm.text_arrays import LOWER_BYTES, Words, flat_bytes, text_blocks
from sparkrec.session import write_table

#: Bytes of context; a run of one more byte must fit 63 bits.
ORDER = 5
#: Bytes of text in a block, on average.
BLOCK_TEXT = 24 << 20
SPACE, END = 32, 10
#: Words hold everything but these bytes, so SPACE and END can separate them.
WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
#: Stands for the end of a text among the hashes of words.
END_WORD = 0

ASKED = "block int, is_word boolean, code bigint, n bigint"


def read_block(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of some texts, the code of every byte after its context, and how many codes each text has.

    Texts count as their words in lower case (A-Z only), with one space between
    two words and an end after the last.  The context of a text's first bytes is
    filled up with ends.
    """
    data, offsets = flat_bytes(texts)
    data = LOWER_BYTES[data]
    words = Words(data, offsets, WORD)
    taken = np.diff(words.bounds)
    cells = words.lengths + 1  # with the separator
    total = np.concatenate([[0], np.cumsum(cells)])
    sizes = np.maximum(total[words.bounds[1:]] - total[words.bounds[:-1]], 1)
    first = np.cumsum(sizes + ORDER) - sizes  # of each text, after its filling
    stream = np.full(int((sizes + ORDER).sum()), END, np.uint8)
    at = first[words.text] + total[:-1] - total[words.bounds[:-1]][words.text]
    stream[ragged_take(at, words.lengths)] = data[ragged_take(words.starts, words.lengths)]
    last = np.zeros(len(cells), bool)
    last[words.bounds[1:][taken > 0] - 1] = True
    stream[(at + words.lengths)[~last]] = SPACE
    codes = np.zeros(max(len(stream) - ORDER, 0), np.int64)
    for k in range(ORDER + 1):
        codes |= stream[ORDER - k : len(stream) - k].astype(np.int64) << (8 * k)
    return words, codes[ragged_take(first - ORDER, sizes)], sizes


def _counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = np.sort(codes)
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.zeros(0, np.int64)
    return codes[first], np.diff(np.append(first, len(codes)))


def _sum_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.concatenate([p[0] for p in parts])
    order = np.argsort(codes, kind="stable")
    codes, n = codes[order], np.concatenate([p[1] for p in parts])[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return codes[first], np.add.reduceat(n, first)


def _asked(key: tuple, rows: pa.Table) -> pa.Table:
    """Distinct runs and words of a block, and how often its training texts hold them."""
    found: tuple[list, list] = ([], [])
    for batch in rows.to_batches():
        for part in text_blocks(batch, "text"):
            words, codes, sizes = read_block(part.column("text"))
            learnt = part.column("learn").to_numpy(zero_copy_only=False)
            ends = np.full(len(sizes), END_WORD)
            word = np.concatenate([words.hashes.view(np.int64), ends]), np.concatenate([learnt[words.text], learnt])
            for into, (values, use) in zip(found, ((codes, np.repeat(learnt, sizes)), word), strict=True):
                into.append(_counts(values[use]))
                unseen = _counts(values[~use])[0]
                into.append((unseen, np.zeros(len(unseen), np.int64)))
                if sum(len(codes) for codes, _ in into[1:]) > len(into[0][0]):  # hold few codes more than once
                    into[:] = [_sum_counts(into)]
    tables = []
    for is_word, parts in enumerate(found):
        codes, n = _sum_counts(parts)
        same = np.full(len(codes), key[0].as_py(), np.int32), np.full(len(codes), bool(is_word))
        tables.append(pa.table({"block": same[0], "is_word": same[1], "code": codes, "n": n}))
    return pa.concat_tables(tables)


def _parent(column: str, level: int) -> Column:
    """The last ``level`` bytes of a code or context."""
    return F.col(column).bitwiseAND(F.lit((1 << 8 * level) - 1))


def price_runs(runs: DataFrame, folder: str) -> DataFrame:
    """Log10 probability of the last byte of every run after the bytes before it: code, price.

    ``runs`` has code and n, its count in the training texts, 0 for a run that only
    other texts hold.  Level by level, ``waiting`` holds the runs not found so far
    and what their escapes have cost.
    """
    spark = runs.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        write_table(table, os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    level = runs.where("n > 0")
    waiting = runs.select("code", F.lit(0.0).alias("price"))
    shorter, prices = None, []
    for k in range(ORDER, -1, -1):
        if k < ORDER:
            longer, level = level, stored(level.groupBy(_parent("code", k + 1).alias("code")).agg(F.count(F.lit(1)).alias("n")), f"level-{k}")
            # What the longer context could have predicted: its bytes, and their weight here.
            shorter = longer.select(F.shiftright("code", 8).alias("longer"), _parent("code", k + 1).alias("code")).join(level, "code").groupBy(
                "longer").agg(F.sum("n").alias("excluded"), F.count(F.lit(1)).alias("excluded_kinds"))
        here = level.groupBy(F.shiftright("code", 8).alias("context")).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
        asked = waiting.select(
            F.col("code").alias("run"), "price", _parent("code", k + 1).alias("code"),
            F.shiftright(_parent("code", k + 1), 8).alias("context"), F.shiftright(_parent("code", k + 2), 8).alias("longer"),
        ).join(level, "code", "left").join(here, "context", "left")
        if shorter is not None:
            asked = asked.join(shorter, "longer", "left")
        else:
            asked = asked.withColumns({"excluded": F.lit(0), "excluded_kinds": F.lit(0)})
        weight = 2 * (F.col("total") - F.coalesce("excluded", F.lit(0)))
        kinds = F.col("kinds") - F.coalesce("excluded_kinds", F.lit(0))
        step = F.when(F.col("n").isNotNull(), F.log10((2 * F.col("n") - 1) / weight)).when(kinds > 0, F.log10(kinds / weight)).otherwise(F.lit(0.0))
        done = stored(asked.select(F.col("run").alias("code"), (F.col("price") + step).alias("price"), F.col("n").isNotNull().alias("found")), f"priced-{k}")
        prices.append(done.where("found").select("code", "price"))
        waiting = done.where("not found").select("code", "price")
    # Bytes that no training text holds share what is left evenly.
    left = 256 - level.agg(F.count(F.lit(1))).scalar()
    prices.append(waiting.select("code", (F.col("price") - F.log10(left)).alias("price")))
    out = prices[0]
    for part in prices[1:]:
        out = out.unionByName(part)
    return out


def _look_up(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    return values[np.searchsorted(keys, asked)]


def _scores(rows: pa.Table, answers: pa.Table, tokens: int, kinds: int) -> Iterator[pa.RecordBatch]:
    """Scores of a block's texts from the prices of its runs and the counts of its words."""
    is_word = answers.column("is_word").to_numpy()
    code, value = answers.column("code").to_numpy(), answers.column("value").to_numpy()
    known = []
    for chosen in (~is_word, is_word):
        order = np.argsort(code[chosen])
        known.append((code[chosen][order], value[chosen][order]))
    (runs, prices), (hashes, counts) = known
    for batch in rows.to_batches():
        for part in text_blocks(batch, "text"):
            words, codes, sizes = read_block(part.column("text"))
            score = np.add.reduceat(_look_up(runs, prices, codes), np.cumsum(sizes) - sizes)
            count = _look_up(hashes, counts, words.hashes.view(np.int64))
            end = _look_up(hashes, counts, np.full(1, END_WORD))[0]
            base = np.log10((np.append(count, end) + 0.5) / (tokens + 0.5 * (kinds + 1)))
            texts = len(sizes)
            yield pa.record_batch({
                "kept": part.column("kept"),
                "n_tokens": np.diff(words.bounds) + 1,
                "n_known": np.bincount(words.text, count > 0, texts).astype(np.int64) + int(end > 0),
                "base_score": np.bincount(words.text, base[:-1], texts) + base[-1],
                "score": score,
            })


def score_texts(documents: DataFrame, learn: Column, folder: str, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model learnt from the rows where ``learn`` is true.

    Returns the columns ``keep`` with n_tokens (words and one end), n_known (those in
    the training texts), train_tokens, base_score and score.  ``score`` comes from
    the byte contexts, ``base_score`` from word counts alone.  Both are probabilities of
    the same words in lower case.  A null text counts as empty and has only its end;
    a null in ``learn`` counts as false.  Repeated rows are scored and learnt from
    once each.  Other columns are left out, and kept ones may have any name.
    ``folder`` takes the tables of the trie and must be shared.
    """
    spark = documents.sparkSession
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    blocks = (documents.agg(F.sum(F.octet_length(body))).first()[0] or 0) // BLOCK_TEXT + 1
    texts = documents.select(
        F.pmod(F.xxhash64(*keep, text), F.lit(blocks)).cast("int").alias("block"),
        F.struct(*keep).alias("kept"), body.alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    write_table(texts.select("block", "text", "learn").groupBy("block").applyInArrow(_asked, ASKED), os.path.join(folder, "asked"))
    asked = spark.read.parquet(os.path.join(folder, "asked"))
    write_table(asked.groupBy("is_word", "code").agg(F.sum("n").alias("n")), os.path.join(folder, "counts"))
    counts = spark.read.parquet(os.path.join(folder, "counts"))
    words = counts.where("is_word").select("code", "n")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    values = price_runs(counts.where("not is_word").select("code", "n"), folder).select(F.lit(False).alias("is_word"), "code", F.col("price").alias("value"))
    values = values.unionByName(words.select(F.lit(True).alias("is_word"), "code", F.col("n").cast("double").alias("value")))
    answers = asked.drop("n").join(values, ["is_word", "code"])
    kept = T.StructType([T.StructField("kept", texts.schema["kept"].dataType)])
    for name, kind in (("n_tokens", T.LongType()), ("n_known", T.LongType()), ("base_score", T.DoubleType()), ("score", T.DoubleType())):
        kept = kept.add(name, kind)

    def scores(rows: pa.Table, known: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_scores(rows, known, tokens, kinds))

    scored = texts.select("block", "kept", "text").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scores, kept)
    return scored.select("kept.*", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
