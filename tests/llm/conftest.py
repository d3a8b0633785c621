"""Small tables for the corpus operators."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with columns whose names could clash."""
    def make(rows, id_col="doc_id"):
        return spark.createDataFrame(
            [(i, t, "en", "x", 0) for i, t in rows],
            f"{id_col} long, text string, row string, part string, length int")
    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def rng():
    return random.Random(7)
