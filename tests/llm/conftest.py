from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Rows of (doc_id, text) as a table with the columns of a corpus."""

    def make(rows):
        full = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return make


@pytest.fixture(scope="session")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
