import os

import pytest


@pytest.fixture(scope="session")
def documents_of(spark):
    """Documents from (doc_id, text) pairs, with columns whose names clash with results."""
    def build(rows):
        return spark.createDataFrame(
            [(doc_id, text, "en", "made up", "score", False) for doc_id, text in rows],
            "doc_id long, text string, lang string, kept string, score string, count boolean")
    return build


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
