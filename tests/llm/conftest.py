import os

import pytest

DOCUMENTS = "doc_id bigint, text string"

#: Made-up texts with the shapes that break tokenizers: odd spaces, marks, other scripts, control strings.
ODD_TEXTS = [
    None, "", " ", "\n\n  a<|endoftext|> b  <|endoftext|>\n", "aaaaaaaaa'sfoo''ll  x", "é   \x1c x \x85 y\xa0 z ǅ İ Σ", "日本語テキスト 123456 ١٢٣",
    "x" * 3000 + "ab" * 500, "🙂🙂 \t\t tab", "don't DON'T I'll", "a repeated row", "a repeated row",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts with an extra column whose name operators use inside."""
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOCUMENTS + ", key string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "work")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


BYTE_BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"
