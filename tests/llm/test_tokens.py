"""Encoding, packing and record files against the tokenizers library and exact round trips."""

import random
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sparkrec.llm import bpe, chunk_encoder, packing, token_records
from tests.llm.conftest import BYTE_BPE, ODD_TEXTS, WORD_BPE, tokenizer


def library_ids(name, texts):
    library = Tokenizer.from_file(tokenizer(name))
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def unpack(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name, encoder", [
    (BYTE_BPE, lambda f: bpe.coder(f)[1]), (BYTE_BPE, chunk_encoder.library_encoder), (WORD_BPE, chunk_encoder.library_encoder),
])
def test_random_strings_encode_like_the_library(name, encoder):
    rng = random.Random(1)
    parts = ["a", "b", "the", " ", "  ", "\n", "'s", "'", "é", "<|endoftext|>", "1", "22", "!", "\x1c", "\u0085", "　", "̈", "İ", "\t"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    ids, lengths, _ = encoder(tokenizer(name)).encode(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == library_ids(name, texts)


def test_a_full_chunk_store_starts_anew():
    encoder = chunk_encoder.ChunkEncoder(lambda chunks: (np.arange(len(chunks)), np.ones(len(chunks), np.int64)), store_chunks=2)
    for _ in range(3):
        ids, lengths, _ = encoder.encode(pa.array(["one two three", "two"]))
        assert len(ids) == 4 and lengths.tolist() == [3, 1]
    assert encoder.known == 4  # "two" opens a text and follows a space


def test_encoding_and_decoding_restore_every_text(odd_documents, no_documents):
    rows = {r.doc_id: r for r in bpe.encode_texts(odd_documents, tokenizer(BYTE_BPE)).collect()}
    for i, ids in enumerate(library_ids(BYTE_BPE, ODD_TEXTS)):
        assert unpack(rows[i].ids) == ids and rows[i].n_tokens == len(ids) and rows[i].decoded == (ODD_TEXTS[i] or "")
    assert bpe.encode_texts(no_documents, tokenizer(BYTE_BPE)).count() == 0


@pytest.mark.parametrize("size", [8, 64, 1024])
def test_packing_places_every_token_once(odd_documents, size):
    pieces = packing.pack_documents(odd_documents, tokenizer(BYTE_BPE), size=size).collect()
    whole = {i: ids + [0] for i, ids in enumerate(library_ids(BYTE_BPE, ODD_TEXTS))}
    by_document = groupby(sorted(pieces, key=lambda p: (p.doc_id, p.start)), key=lambda p: p.doc_id)
    found = {doc_id: [(p.start, unpack(p.ids), p.doc_tokens) for p in own] for doc_id, own in by_document}
    for doc_id, ids in whole.items():
        assert [i for _, part, _ in found[doc_id] for i in part] == ids
        assert all(ids[start : start + len(part)] == part and total == len(ids) for start, part, total in found[doc_id])
    for _, window in groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        end = 0
        for piece in window:
            assert piece.offset == end
            end += piece.length
        assert end <= size


def test_packing_an_empty_table_gives_nothing(no_documents):
    assert packing.pack_documents(no_documents, tokenizer(BYTE_BPE)).count() == 0


def test_cuts_cost_as_little_as_the_best_of_all_choices():
    rng = np.random.default_rng(3)
    for _ in range(30):
        points = np.concatenate([[0], np.cumsum(rng.integers(1, 6, 9))])
        penalties, size = rng.integers(0, 5, 10), 8

        def cost(cuts):
            ends = np.array([0, *cuts])
            if (np.diff(ends) > size).any():
                return np.inf
            return (size - np.diff(ends)).sum() + penalties[np.searchsorted(points, cuts)].sum()

        choices = ([p for p, used in zip(points[1:-1], flags) if used] + [points[-1]] for flags in product([0, 1], repeat=8))
        assert cost(packing.choose_cuts(points, penalties, size)) == min(map(cost, choices))


def test_record_files_hold_all_documents_in_order(spark, odd_documents, folder):
    manifest = token_records.write_token_files(odd_documents, tokenizer(WORD_BPE), folder, end_id=2).orderBy("first_key").collect()
    rows = sorted(token_records.read_token_files(spark, folder).collect(), key=lambda r: r.key)
    before = 0
    for row, ids in zip(rows, library_ids(WORD_BPE, ODD_TEXTS), strict=True):
        assert (row.start, unpack(row.ids)) == (before, ids + [2])
        before += row.n_tokens
    last = manifest[-1]
    key, ids = token_records.read_record(last.record_file, last.index_file, last.n_records - 1, "<u2")
    assert key == rows[-1].key and ids.tolist() == unpack(rows[-1].ids)


def test_record_files_of_an_empty_table(spark, no_documents, folder):
    token_records.write_token_files(no_documents, tokenizer(WORD_BPE), folder, end_id=2)
    assert token_records.read_token_files(spark, folder).count() == 0


def test_a_damaged_frame_is_refused():
    good = token_records.frame(b"payload")
    assert token_records.read_frame(pa.BufferReader(good)) == b"payload"
    for at in (0, 9, 14, len(good) - 1):
        bad = bytearray(good)
        bad[at] ^= 1
        with pytest.raises(ValueError):
            token_records.read_frame(pa.BufferReader(bytes(bad)))
