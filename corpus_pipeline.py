"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns what it keeps, with the
columns of the documents table; the last returns pieces of training sequences.
``run`` writes every stage's result to the shared folder and reads it again, so
a lost executor costs one stage at most.

A stage judges every row by itself: rows that share a doc_id but not their text
are different documents, and a null text is judged like an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm import exact_duplicates, language, near_duplicates, packing, quality
from sparkrec.llm.queries import GOOD_QUALITY, is_held_out, table, tokenizer_file
from sparkrec.session import new_work_path


ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number that only rows of equal doc_id and text share."""
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row number is not among the rejected ones."""
    return numbered(docs).join(rejected.select(ROW), ROW, "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, such as null, empty and letterless texts; repeated rows share their fate."""
    nothing = F.lit(None).cast("string")
    records = numbered(docs).select(
        ROW, "text", nothing.alias("declared"), nothing.alias("suffix"), nothing.alias("domain"), F.col("source").alias("host")
    )
    found = language.identify(records, language.fit_trigrams(docs), new_work_path(spark, "languages"), [ROW])
    return without(docs, found.where(F.col("lang") == language.UNKNOWN))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model scores low; repeated rows share their fate."""
    model = quality.fit(docs, table(spark, sf_dir, "labels"), "quality", ~is_held_out())
    return without(docs, quality.score(numbered(docs), model, key=ROW).where(F.col("score") < GOOD_QUALITY))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest doc_id of each group of equal texts, and a row stored several times once."""
    place = F.coalesce("doc_id", F.lit(-1)).cast("decimal(19,0)") * F.lit(1 << 62).cast("decimal(19,0)")
    rows = docs.withColumn(ROW, (place + F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2)).cast("decimal(38,0)"))
    copies = exact_duplicates.find_copies(rows, new_work_path(spark, "exact-duplicates"), key=ROW)
    path = new_work_path(spark, "surplus-rows")
    surplus = copies.groupBy(ROW).agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    surplus.where(~F.col("kept") | (F.col("n") > 1)).write.parquet(path)
    surplus = spark.read.parquet(path)
    repeated = rows.join(surplus.where("kept"), ROW, "left_semi").dropDuplicates([ROW])
    return rows.join(surplus.select(ROW), ROW, "left_anti").unionByName(repeated).select(docs.columns)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates; texts under five words have none."""
    classes = near_duplicates.find_near_duplicates(numbered(docs), new_work_path(spark, "near-duplicates"), key=ROW)
    return without(docs, classes.where(F.col(ROW) != F.col("class_id")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences; a null or empty text is one end token."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", no_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs, folder = table(spark, sf_dir, "documents"), new_work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
