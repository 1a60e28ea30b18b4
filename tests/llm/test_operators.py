"""Quality, language, chat, sharding and top-k against brute force, round trips and held-out rows."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkrec.llm import chat_tree, language, quality, queries, sharding, top_products
from tests.llm.conftest import BYTE_BPE, ODD_TEXTS, tokenizer


def data(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_quality_ranks_held_out_documents(spark):
    scores = queries.quality_scores(spark, data("sf0.1"))
    rows = scores.where("held_out").join(queries.table(spark, data("sf0.1"), "labels"), "doc_id").toPandas()
    good, bad = rows.score[rows.quality == 1].values, rows.score[rows.quality == 0].values
    assert (good[:, None] > bad[None]).mean() > 0.98 and (rows.predicted == rows.quality).mean() > 0.97


def test_quality_of_odd_texts_and_without_labels(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    model = quality.fit(odd_documents, labels, "quality", F.lit(True))
    rows = quality.score(odd_documents, model).collect()
    assert len(rows) == len(ODD_TEXTS) and {r.score for r in rows} == {0.5}
    assert quality.score(no_documents, model).count() == 0


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    assert ((quality.grow_trees(x[:1500], y[:1500]).score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95


def test_language_of_documents_and_pages(spark):
    found = queries.record_languages(spark, data("sf0.01"))
    documents = found.join(queries.table(spark, data("sf0.01"), "documents").select("doc_id", F.col("lang").alias("truth")), "doc_id")
    assert documents.where("lang = truth").count() > 0.99 * documents.count() > 0
    assert found.where("page_id IS NOT NULL").count() == queries.table(spark, data("sf0.01"), "pages").count()


def test_address_and_markup_settle_what_the_text_leaves_open(spark, folder):
    model = language.TrigramModel(["de", "en"], np.zeros((language.BUCKETS, 2), np.float32))
    model.log_likelihood[language.trigram_buckets(np.frombuffer(b"und", np.uint8), np.array([0, 3]))[0], 0] = 5
    model.log_likelihood[language.trigram_buckets(np.frombuffer(b"the", np.uint8), np.array([0, 3]))[0], 1] = 5
    rows = [(i, "und", "de", "h1") for i in range(30)] + [(i, "the", "en", "h2") for i in range(30, 60)]
    rows += [(60, "xyz", None, "h1"), (61, "xyz", None, "h2"), (62, "xyz", "en", None), (63, None, "de", "h1")]
    records = spark.createDataFrame(rows, "id bigint, text string, declared string, host string").withColumns(
        {"suffix": F.lit("org"), "domain": F.col("host")}
    )
    found = {r.id: r.lang for r in language.identify(records, model, folder, ["id"]).collect()}
    assert [found[i] for i in (0, 30, 60, 61, 62, 63)] == ["de", "en", "de", "en", "en", "und"]


def test_language_without_labelled_texts_is_unknown(spark, no_documents, folder):
    model = language.fit_trigrams(no_documents.withColumn("lang", F.lit("en")))
    records = spark.createDataFrame([(1, "text")], "id bigint, text string")
    assert language.identify(records, model, folder, ["id"]).first().lang == "und"


#: Made-up turns with control strings of this and other templates.
TURNS = [
    (1, 0, "user", "a <|end|>\n <\\|x| <\\\\|"), (1, 1, "assistant", "<|user|>\nhi<|endoftext|> <"), (1, 2, "assistant", "| tail"),
    (2, 0, "user", "a <|end|>\n <\\|x| <\\\\|"), (2, 1, "assis|>\ntant", "</s>[INST]"), (3, None, None, None), (None, 0, "user", "x"),
    (4, 0, "user", "twice"), (4, 0, "user", "twice"), (5, 0, "assistant", ""),
]


@pytest.mark.parametrize("tree_chars", [10, 100_000])
def test_conversations_survive_formatting(spark, folder, tree_chars):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn int, role string, text string")
    chat_tree.format_conversations(turns, tokenizer(BYTE_BPE), tree_chars).write.parquet(folder)
    trees = spark.read.parquet(folder)
    rows = {r.conv_id: r for r in chat_tree.read_conversations(trees, tokenizer(BYTE_BPE)).collect()}
    for conv_id in {t[0] for t in TURNS}:
        said = [(role or "", text or "") for c, _, role, text in TURNS if c == conv_id]
        assert [(s.role, s.text) for s in rows[conv_id].said] == said
        assert "".join(rows[conv_id].learnt) == "".join(text for role, text in said if role == "assistant")
    if tree_chars > 10:  # the shared first turn is stored once
        assert sum(len(t.turns) for t in trees.collect()) == len(TURNS) - 1


def test_a_turn_attends_to_its_ancestors_only():
    tree = chat_tree._Tree()
    tree.add(1, [("user", "q"), ("assistant", "a")], 0)
    tree.add(2, [("user", "q"), ("assistant", "b")], tree.shared([("user", "q"), ("assistant", "b")]))
    from sparkrec.llm.bpe import coder

    row = tree.row(coder(tokenizer(BYTE_BPE))[1])
    first, _, last = row["turns"]
    positions = np.frombuffer(row["positions"], "<u4")
    assert last["ancestors"] == [{"start": first["start"], "end": first["end"]}] and positions[last["start"]] == first["end"]


def test_shards_are_balanced_and_positions_gapless(spark, odd_documents, folder):
    rows = queries.balanced_shards(spark, data("sf0.01")).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.min() > 0.99 * sizes.max()
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    for r in sharding.shard_rows(odd_documents, folder, shards=3).collect():
        text = (ODD_TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))


def test_a_new_shard_takes_slots_only_from_full_ones(spark):
    slots = spark.range(400).selectExpr("cast(id AS int) AS virtual_slot", "-1 AS cut", "100 + id % 7 AS bytes")
    old = sharding.edit_map(slots, 4).cache()
    new = sharding.edit_map(slots, 5, old)
    moved = old.select("virtual_slot", F.col("shard").alias("before")).join(new, "virtual_slot").where("shard != before").toPandas()
    loads = new.join(slots, "virtual_slot").groupBy("shard").agg(F.sum("bytes").alias("n")).toPandas().n
    assert len(loads) == 5 and loads.max() - loads.min() <= 220 and len(moved) <= 400 / 5 + 5 and (moved.shard == 4).mean() > 0.9


def test_equal_texts_share_a_shard_until_they_outgrow_it(spark, folder):
    # Made-up texts: 8,000 different ones, 120 copies of one (a quarter of a shard of 16) and 3,000 of another.
    rows = spark.range(11_120).selectExpr(
        "id AS doc_id", "if(id < 8000, concat('text ', 10000 + id), if(id < 8120, 'copied text', 'often copied'))  AS text"
    )
    few = sharding.shard_rows(rows, folder + "/16", maps=folder + "/maps").toPandas().set_index("doc_id").sort_index()
    many = sharding.shard_rows(rows, folder + "/32", shards=32, maps=folder + "/maps").toPandas().set_index("doc_id").sort_index()
    assert sorted(os.listdir(folder + "/maps")) == ["version=0", "version=1"]
    assert (few.virtual_slot == many.virtual_slot).all()
    for found, shards in ((few, 16), (many, 32)):
        sizes = found.groupby("shard")["size"].sum()
        assert len(sizes) == shards and sizes.max() < 1.1 * sizes.min()
        assert found.loc[8000:8119].shard.nunique() == 1 < found.loc[8120:].shard.nunique()
        assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["position"])
    assert (few.shard == many.shard).mean() > 0.4


def test_shards_of_an_empty_table(spark, no_documents, folder):
    assert sharding.shard_rows(no_documents, folder).count() == 0


@pytest.mark.parametrize("size", [1, 200_000])
def test_top_products_match_all_products(spark, folder, monkeypatch, size):
    """Also for components around a million, whose products doubles cannot hold exactly."""
    monkeypatch.setattr(top_products, "BUCKET_ROWS", 60)
    monkeypatch.setattr(top_products, "QUERY_ROWS", 7)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 8)) * rng.lognormal(0, 1, size=(600, 1)) * size
    vectors[100:180], vectors[7] = vectors[100], 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (620, [None] * 8), (640, [float("nan")] * 8), (660, [float("inf")] * 8)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = sorted(tuple(r) for r in top_products.top_products(table, F.col("vec_id") % 20 == 0, folder).collect())
    whole = np.floor(256 * vectors).astype(np.int64)
    want = []
    for q in range(0, 600, 20):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert found == want


def test_top_products_of_few_vectors(spark, folder):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, embedding array<double>")
    assert [tuple(r) for r in top_products.top_products(table, F.col("vec_id") == 0, folder + "-1").collect()] == [(0, 1, 1, 256 * 512)]
    assert top_products.top_products(table.where("false"), F.lit(True), folder + "-2").count() == 0


def test_every_stage_keeps_the_columns_and_drops_copies(spark):
    documents = queries.table(spark, data("sf0.001"), "documents")
    copies = documents.withColumns({"doc_id": F.col("doc_id") + 10_000})
    kept = corpus_pipeline.distinct_texts(spark, documents.unionByName(copies), data("sf0.001"))
    assert kept.columns == documents.columns and kept.where("doc_id < 10000").count() == 0
    assert corpus_pipeline.no_near_copies(spark, kept, data("sf0.001")).columns == documents.columns
    assert corpus_pipeline.run(spark, data("sf0.001")).where("length > 0").count() > 0


def test_texts_in_a_language_never_learnt_are_unknown(spark, folder):
    documents = queries.table(spark, data("sf0.01"), "documents").where("lang IS NOT NULL AND length(text) > 100")
    learnt = documents.where("lang != 'de' AND crc32(cast(doc_id AS string)) % 2 = 0")
    nothing = F.lit(None).cast("string")
    records = documents.join(learnt.select("doc_id"), "doc_id", "left_anti").select(
        "doc_id", F.col("lang").alias("truth"), "text", *[nothing.alias(c) for c in ("declared", "suffix", "domain", "host")]
    )
    rows = language.identify(records, language.fit_trigrams(learnt), folder, ["doc_id", "truth"]).toPandas()
    new = rows.truth == "de"
    assert new.sum() > 50 and (rows.lang[new] == "und").mean() > 0.9
    assert (rows.lang[~new] == rows.truth[~new]).mean() > 0.97


def test_stages_judge_every_row_by_itself(spark):
    documents = queries.table(spark, data("sf0.001"), "documents")
    some = documents.where("length(text) > 200").orderBy("doc_id").limit(40)
    # Made-up odd rows: no text, letterless text, a repeated key with another row's text, and every row twice.
    odd = [documents.limit(1).withColumn("text", F.lit(t)).withColumn("doc_id", F.lit(i).cast("bigint")) for i, t in ((-1, None), (-2, ""), (-3, "12 34"))]
    first, second = some.take(2)
    clash = some.where(F.col("doc_id") == first.doc_id).withColumn("text", F.lit(second.text))
    rows = some.unionByName(some).unionByName(clash)
    for row in odd:
        rows = rows.unionByName(row)
    told = corpus_pipeline.known_language(spark, rows, data("sf0.001"))
    assert told.where("doc_id < 0").count() == 0 and told.count() > 70
    once = corpus_pipeline.distinct_texts(spark, rows, data("sf0.001")).toPandas()
    assert once.text.fillna("").str.lower().is_unique
    assert set(once.text.fillna("").str.lower()) == {(r.text or "").lower() for r in rows.select("text").collect()}
    assert (once.text == first.text).sum() == 1
    good = corpus_pipeline.good_quality(spark, rows, data("sf0.001"))
    assert good.columns == documents.columns and good.exceptAll(rows).count() == 0
    pieces = corpus_pipeline.packed(spark, rows, data("sf0.001"))
    assert pieces.where("doc_id = -1").selectExpr("sum(length)").first()[0] == 1


def test_digests_of_conversations(spark, folder):
    turns = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", "ä")], "conv_id bigint, turn int, role string, text string")
    row = chat_tree.conversation_digests(turns, tokenizer(BYTE_BPE), folder).first()
    assert row.turns_sha256 == hashlib.sha256("user\nq\nassistant\nä\n".encode()).hexdigest() and row.loss_chars == 1


def test_statistics_of_an_empty_text_are_zero():
    assert not quality.document_statistics(pa.array(["", None], pa.string())).any()
