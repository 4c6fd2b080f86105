"""Fixtures for the corpus operator tests."""

import os

import pytest

from plotveil.storage import ship_library


@pytest.fixture(scope="session")
def spark(spark):
    ship_library(spark)
    return spark


@pytest.fixture(scope="session")
def sample_corpus():
    """Return the directory of sample documents, labels, pages, embeddings and a benchmark."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
