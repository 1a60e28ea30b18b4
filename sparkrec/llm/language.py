"""Language identification by fusing evidence with Bayes' rule.

For each record the posterior over languages combines

- the likelihood of its text under byte-trigram models,
- the language its markup declares, weighed by how far declarations can be
  trusted in this corpus, and
- a prior from its address: the host's other records, smoothed towards those of
  its domain, its address suffix and the whole corpus.

Priors and trust come from grouped sums over all records.  A record's own text
is taken out of its host's sums, so it never confirms itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.text_arrays import flat_bytes, text_blocks

#: Texts of each language the trigram models are fitted on.
TRAINING_TEXTS = 2_000
BUCKETS = 1 << 16
#: Neighbouring trigrams depend on each other: a text counts as this many at most.
TRIGRAMS_COUNTED = 40
#: A text is in none of the languages if its trigrams are less likely than a language's own by more than
#: this many standard errors, in all of them.
STRANGE = 14.0
#: Records that the level above a host, domain or suffix weighs as much as.
PRIOR_WEIGHT = 10.0
LEVELS = ("suffix", "domain", "host")
UNKNOWN = "und"

_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def trigram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every byte trigram that holds a letter, and the bounds between texts."""
    folded = _FOLD[data]
    if len(folded) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    code = folded[:-2] | folded[1:-1] << np.uint32(8) | folded[2:] << np.uint32(16)
    counts = code != 0x202020
    inner = offsets[1:-1]
    for back in (1, 2):  # trigrams across two texts
        counts[inner[(inner >= back) & (inner - back < len(code))] - back] = False
    before = np.concatenate([[0], np.cumsum(counts)])
    bucket = (code[counts] * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return bucket.astype(np.int64), before[np.minimum(offsets, len(code))]


@dataclass
class TrigramModel:
    languages: list[str]
    log_likelihood: np.ndarray  # buckets x languages
    expected: np.ndarray | float = -np.inf  # mean log likelihood of a language's own trigrams; without it no text is unlike the language
    spread: np.ndarray | float = 1.0  # and their standard deviation

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tempered log likelihood of each text per language, and its number of trigrams: 0 if no language is like it."""
        bucket, bounds = trigram_buckets(*flat_bytes(texts))
        n = np.diff(bounds)
        total = np.zeros((len(n), len(self.languages)))
        some = np.flatnonzero(n)
        if len(some):
            for k in range(len(self.languages)):
                total[some, k] = np.add.reduceat(self.log_likelihood[bucket, k], bounds[some], dtype=np.float64)
        counted, mean = np.minimum(n, TRIGRAMS_COUNTED)[:, None], total / np.maximum(n, 1)[:, None]
        strange = (self.expected - mean) * np.sqrt(np.maximum(counted, 1)) > STRANGE * self.spread
        return mean * counted, np.where(strange.all(axis=1), 0, n)


def fit_trigrams(texts: DataFrame, language: str = "lang", text: str = "text", rows: int = TRAINING_TEXTS) -> TrigramModel:
    """Trigram models from about ``rows`` labelled texts of each language, drawn row by row."""
    known = texts.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    sizes = known.groupBy(language).count()
    chosen = (
        known.select(F.col(language).alias("language"), F.col(text).cast("string").alias("text"))
        .join(F.broadcast(sizes.withColumnRenamed(language, "language")), "language")
        .where(F.rand(7) * F.col("count") < rows).select("language", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for block in text_blocks(batch, "text"):
                bucket, bounds = trigram_buckets(*flat_bytes(block.column("text")))
                names = np.array(block.column("language").to_pylist())
                for name in np.unique(names):
                    of = np.repeat(names == name, np.diff(bounds))
                    counts[name] = counts.get(name, 0) + np.bincount(bucket[of], minlength=BUCKETS)
        for name, found in counts.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(found[at])], ["language", "bucket", "n"])

    found = chosen.mapInArrow(run, "language string, bucket bigint, n bigint").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(found.column("language").to_pylist()))
    counts = np.zeros((BUCKETS, len(languages)))
    at = np.searchsorted(languages, found.column("language").to_pylist()) if languages else []
    counts[found.column("bucket").to_numpy(), at] = found.column("n").to_numpy()
    likelihood = np.log((counts + 0.5) / (counts.sum(0) + 0.5 * BUCKETS))
    share = counts / np.maximum(counts.sum(0), 1)
    expected = (share * likelihood).sum(0)
    spread = np.sqrt((share * (likelihood - expected) ** 2).sum(0))
    return TrigramModel(languages, likelihood.astype(np.float32), expected, spread)


def address_parts(url: Column) -> tuple[Column, Column, Column]:
    """Suffix, domain and host of an address; empty without one."""
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?([^/?#:]+)", 1))
    return F.substring_index(host, ".", -1), F.substring_index(host, ".", -2), host


def declared_language(html: Column) -> Column:
    """Primary language tag of the html element, or null."""
    found = F.regexp_extract(html, r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})", 1)
    return F.when(found != "", F.lower(found))


def visible_text(html: Column) -> Column:
    """Text of a page without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")


def softmax(weights: np.ndarray) -> np.ndarray:
    """Normalised exponentials of every row."""
    found = np.exp(weights - weights.max(axis=1, keepdims=True))
    return found / found.sum(axis=1, keepdims=True)


def _columns(batch: pa.RecordBatch, prefix: str, languages: range) -> np.ndarray:
    return np.column_stack([batch.column(f"{prefix}{k}").to_numpy() for k in languages])


def address_priors(rows: DataFrame, languages: range) -> DataFrame:
    """For every host the sums of its records' text posteriors (s) and the smoothed shares of its domain (p)."""
    hosts = rows.groupBy(*LEVELS).agg(*[F.sum(f"t{k}").alias(f"s{k}") for k in languages])
    whole = [x or 0.0 for x in hosts.agg(*[F.sum(f"s{k}") for k in languages]).first()]

    def smoothed(levels: list[str], above: DataFrame | None) -> DataFrame:
        own = hosts.groupBy(*levels).agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in languages])
        if above is None:
            own = own.withColumns({f"p{k}": F.lit((whole[k] + 1) / (sum(whole) + len(whole))) for k in languages})
        else:
            own = own.join(above, levels[:-1])
        size = sum(F.col(f"s{k}") for k in languages) + PRIOR_WEIGHT
        return own.select(*levels, *[((F.col(f"s{k}") + PRIOR_WEIGHT * F.col(f"p{k}")) / size).alias(f"p{k}") for k in languages])

    return hosts.join(smoothed(["suffix", "domain"], smoothed(["suffix"], None)), ["suffix", "domain"])


def identify(records: DataFrame, model: TrigramModel, folder: str, keys: list[str], min_confidence: float = 0.5) -> DataFrame:
    """Language of every record: the keys, ``lang``, ``confidence`` and ``text_lang`` (from the text alone).

    ``records`` has text, declared, suffix, domain and host beside the keys; each
    may be null.  ``lang`` is ``und`` where the text has no letters, is unlike
    every language of the model, or no language reaches ``min_confidence``.  Repeated rows are kept; further columns are left
    out.  ``folder`` takes the evidence of all records and must be shared.
    """
    languages = range(len(model.languages))
    if not model.languages:
        unknown = F.lit(UNKNOWN)
        return records.select(*keys, unknown.alias("lang"), F.lit(0.0).alias("confidence"), unknown.alias("text_lang"))
    names = np.array([*model.languages, UNKNOWN])

    def weigh_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                found, n = model.evidence(block.column("text"))
                posterior = softmax(found) * (n > 0)[:, None]
                kept = block.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(n), *(pa.array(np.ascontiguousarray(v[:, k])) for v in (found, posterior) for k in languages)],
                    [*kept.schema.names, "trigrams", *(f"{v}{k}" for v in "et" for k in languages)],
                )

    named = [F.col(c).alias(f"key{i}") for i, c in enumerate(keys)]
    source = records.select(
        *named, F.col("text").cast("string").alias("text"), F.coalesce("declared", F.lit("")).alias("declared"),
        *(F.coalesce(c, F.lit("")).alias(c) for c in LEVELS),
    )
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source.schema if f.name != "text")
    scores = ", ".join(f"{v}{k} double" for v in "et" for k in languages)
    source.mapInArrow(weigh_text, f"{kept}, trigrams bigint, {scores}").write.parquet(os.path.join(folder, "evidence"))
    rows = records.sparkSession.read.parquet(os.path.join(folder, "evidence"))

    # How often records of a language declare each tag.
    declared = rows.groupBy("declared").agg(*[F.sum(f"t{k}").alias(f"d{k}") for k in languages])
    *declaring, tags = declared.agg(*[F.sum(f"d{k}") for k in languages], F.count(F.lit(1))).first()
    declaring = np.array([n or 0.0 for n in declaring])

    def fuse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, own, host, prior, tag = (_columns(batch, v, languages) for v in "etspd")
            declares = np.array(pc.not_equal(batch.column("declared"), ""))[:, None]
            trust = np.where(declares, np.log((tag + 1) / (declaring + tags)), 0)
            found = softmax(text + trust + np.log(np.maximum(host - own, 0) + PRIOR_WEIGHT * prior))
            told = batch.column("trigrams").to_numpy() > 0
            sure = found.max(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(f"key{i}") for i in range(len(keys))),
                    pa.array(names[np.where(told & (sure >= min_confidence), found.argmax(axis=1), -1)], pa.string()),
                    pa.array(sure), pa.array(names[np.where(told, text.argmax(axis=1), -1)], pa.string()),
                ],
                [*(f"key{i}" for i in range(len(keys))), "lang", "confidence", "text_lang"],
            )

    result = ", ".join(f"key{i} {source.schema[f'key{i}'].dataType.simpleString()}" for i in range(len(keys)))
    return (
        rows.join(address_priors(rows, languages), list(LEVELS)).join(declared, "declared")
        .mapInArrow(fuse, f"{result}, lang string, confidence double, text_lang string")
        .withColumnsRenamed({f"key{i}": c for i, c in enumerate(keys)})
    )
