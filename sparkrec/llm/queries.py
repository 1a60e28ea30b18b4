"""The text operators applied to the tables of a data folder.

Every function takes (spark, base_dir) and reads whole tables.  Tokenizer files
come from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm import bpe, collocations, exact_duplicates, language, near_duplicates, packing, quality, ranked_search, sharding, text_scoring, token_records, top_products
from sparkrec.session import new_work_path


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = bpe.encode_texts(table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256")
    )


def token_record_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as binary token records and report what the files hold."""
    folder = new_work_path(spark, "token-records")
    token_records.write_token_files(table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), folder, end_id=2)
    return token_records.read_token_files(spark, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document in training sequences of at most 1024 tokens."""
    pieces = packing.pack_documents(table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    return exact_duplicates.find_copies(table(spark, base_dir, "documents"), new_work_path(spark, "exact-duplicates"))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal size in bytes."""
    rows = sharding.shard_rows(table(spark, base_dir, "documents"), new_work_path(spark, "shards"), shards=16)
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    embeddings = table(spark, base_dir, "embeddings")
    return top_products.top_products(embeddings, F.col("vec_id") % 50 == 0, new_work_path(spark, "top-products"))


#: A document is of good quality from this score on.
GOOD_QUALITY = 0.3


def is_held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, by the checksum of their key, from which nothing is learnt."""
    return F.crc32(F.encode(F.col(key).cast("string"), "utf-8")) % 5 == 0


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, from a model that never sees the held-out fifth."""
    documents = table(spark, base_dir, "documents")
    model = quality.fit(documents, table(spark, base_dir, "labels"), "quality", ~is_held_out())
    return quality.score(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    )


def record_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document and of every crawled page.

    A document's source stands for its host.  Its own language label only takes
    part in fitting the trigram models, never as evidence for the document.
    """
    documents, pages = table(spark, base_dir, "documents"), table(spark, base_dir, "pages")
    suffix, domain, host = language.address_parts(F.col("url"))
    nothing = F.lit(None).cast("string")
    records = documents.select(
        "doc_id", F.lit(None).cast("bigint").alias("page_id"), "text", nothing.alias("declared"),
        nothing.alias("suffix"), nothing.alias("domain"), F.col("source").alias("host"),
    ).unionByName(pages.select(
        F.lit(None).cast("bigint").alias("doc_id"), "page_id", language.visible_text(F.col("html")).alias("text"),
        language.declared_language(F.col("html")).alias("declared"), suffix.alias("suffix"), domain.alias("domain"), host.alias("host"),
    ))
    return language.identify(records, language.fit_trigrams(documents), new_work_path(spark, "languages"), ["doc_id", "page_id"])


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_duplicates.find_near_duplicates(table(spark, base_dir, "documents"), new_work_path(spark, "near-duplicates"))


def text_log_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document, from byte contexts learnt on four fifths of them.

    The held-out fifth has remainder 1, so it is another one than the classifier's.
    """
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")) % 5 == 1
    scored = text_scoring.score_texts(table(spark, base_dir, "documents"), ~held_out, new_work_path(spark, "text-scores"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def collocations_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return collocations.find_collocations(table(spark, base_dir, "documents"), new_work_path(spark, "collocations"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = table(spark, base_dir, "benchmark")
    return ranked_search.search(table(spark, base_dir, "documents"), items, new_work_path(spark, "ranked-search"))
