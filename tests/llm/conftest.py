"""Fixtures for the corpus tests."""

import pytest

from foliomill.llm.bpe import load_tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_tokenizer(spark)
