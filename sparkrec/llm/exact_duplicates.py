"""Exact duplicates by grouping, stored in an extendible-hash index on shared files.

Grouping by hash and text finds the copies; the index keeps the groups and
holds one entry per distinct text.  Its directory maps the leading
bits of a text's hash to a bucket; where a bucket would be overfull the
directory uses one more bit, until every bucket fits or the deepest level is
reached.  The counts under every prefix give that end state in one pass, so no
bucket is ever split step by step.  Each bucket is owned by one task and written
to shared files; entries with the same hash but different bytes form a chain.
Everything is DataFrame code.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Entries a bucket may hold, and the most leading bits the directory may use.
BUCKET_ENTRIES = 200_000
MAX_DEPTH = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def comparable(text: Column) -> Column:
    """The text as it is compared: A-Z in lower case, null as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    all_ascii = F.octet_length(text) == F.length(text)
    return F.when(all_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Bucket of every occupied cell, a cell being the first ``max_depth`` bits of the hash.

    A bucket is named by its prefix with a leading 1, which makes it unique over
    all depths.  At most 2 ** max_depth rows.
    """
    cells = entries.groupBy("cell").count()
    prefixes = cells.select("cell", "count", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth"))
    bucket = F.expr(f"shiftright(cell, {max_depth} - depth) + shiftleft(1L, depth)")
    load = F.sum("count").over(Window.partitionBy("bucket"))
    fits = (F.col("load") <= bucket_entries) | (F.col("depth") == max_depth)
    return (
        prefixes.withColumn("bucket", bucket).withColumn("load", load).where(fits)
        .groupBy("cell").agg(F.min_by("bucket", "depth").alias("bucket"))
    )


def build_index(
    texts: DataFrame, folder: str, key: str = "doc_id", text: str = "text",
    bucket_entries: int = BUCKET_ENTRIES, max_depth: int = MAX_DEPTH, hash_bits: int = 64,
) -> DataFrame:
    """Write the index of all distinct texts under ``folder`` and return it.

    One row per distinct text: bucket, hash, ``chain`` (place among different
    texts with this hash), text_sha256, keep (largest key) and group_size.
    Copies are combined before they are shuffled, and grouping by the text
    itself compares its bytes.  ``hash_bits`` below 64 forces collisions.
    """
    spark = texts.sparkSession
    found = (
        texts.select(F.col(key).alias("key"), comparable(F.col(text)).alias("content"))
        .groupBy(short_hash("content", hash_bits).alias("hash"), "content")
        .agg(F.max("key").alias("keep"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("content", 256).alias("text_sha256"), "keep", "group_size")
        .withColumn("cell", F.shiftrightunsigned("hash", 64 - max_depth))
    )
    found.write.parquet(os.path.join(folder, "entries"))
    entries = spark.read.parquet(os.path.join(folder, "entries"))
    chain = F.row_number().over(Window.partitionBy("bucket", "hash").orderBy("text_sha256"))
    (
        entries.join(F.broadcast(directory(entries, bucket_entries, max_depth)), "cell")
        .repartition("bucket")
        .select("bucket", "hash", chain.alias("chain"), "text_sha256", "keep", "group_size")
        .write.parquet(os.path.join(folder, "index"))
    )
    return spark.read.parquet(os.path.join(folder, "index"))


def short_hash(content: str, hash_bits: int) -> Column:
    """The leading bits of a 64-bit hash, the rest zero."""
    return F.xxhash64(content).bitwiseAND(F.lit(-1 << (64 - hash_bits)))


def find_copies(
    texts: DataFrame, folder: str, key: str = "doc_id", text: str = "text",
    bucket_entries: int = BUCKET_ENTRIES, max_depth: int = MAX_DEPTH, hash_bits: int = 64,
) -> DataFrame:
    """For every row: its key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z.  Of equal texts the
    row with the largest key is kept; a null text equals an empty one.  Rows that
    repeat a key and its text count as copies and are all marked kept.  Other
    columns are left out.  ``folder`` takes the index and must be shared.
    """
    index = build_index(texts, folder, key, text, bucket_entries, max_depth, hash_bits)
    rows = texts.select(F.col(key).alias("key"), comparable(F.col(text)).alias("content")).select(
        "key", short_hash("content", hash_bits).alias("hash"), F.sha2("content", 256).alias("text_sha256")
    )
    # A chain is walked by comparing the digests of its entries.
    return rows.join(index, ["hash", "text_sha256"]).select(
        F.col("key").alias(key), F.col("keep").alias("keep_id"), "group_size", F.col("key").eqNullSafe(F.col("keep")).alias("kept"), "text_sha256"
    )
