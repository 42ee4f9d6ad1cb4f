"""Fixtures for the tokenizer under test and the ``tokenizers`` reference implementation."""

import os

import pytest
import tokenizers

from hearthlog.llm.queries import TOKENIZER_FILE, load_standard_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return load_standard_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer():
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
