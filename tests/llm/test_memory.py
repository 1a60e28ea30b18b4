"""Memory of one task over a batch of texts, on made-up texts."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from sparkrec.llm import collocations, text_scoring
from sparkrec.llm.text_arrays import text_blocks


@pytest.fixture(scope="module")
def texts() -> pa.Array:
    """12 MB in texts of 4 KB."""
    letters = np.random.default_rng(1).choice(np.frombuffer(b"etaoin shr ", np.uint8), 3000 * 4096)
    return pa.array([letters[at:at + 4096].tobytes().decode() for at in range(0, len(letters), 4096)])


def _peak(work) -> float:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_phrases_of_a_batch(texts):
    batch = pa.record_batch({"text": texts, "lang": pa.array(["en"] * len(texts))})

    def read():
        for part in text_blocks(batch, "text"):
            collocations.Phrases(part)

    assert _peak(read) < 100


def test_runs_of_a_block(texts):
    rows = pa.table({"text": pa.concat_arrays([texts, texts]), "learn": np.ones(2 * len(texts), bool)})
    assert _peak(lambda: text_scoring._asked((pa.scalar(0),), rows)) < 200
