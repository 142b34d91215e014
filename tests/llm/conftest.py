"""Shared fixtures: the public reference tokenizer for checking token ids, and sample tables."""

import pytest
from tokenizers import Tokenizer

from adtally.llm.bpe import read_tokenizer
from tests.conftest import sample_tables


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="session")
def medium_tables():
    return sample_tables("sf0.01")
