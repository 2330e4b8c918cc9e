"""Fixtures for the corpus operator tests."""

import os
from pathlib import Path
from random import Random

import pytest
from tokenizers import Tokenizer

from wattledger.llm.tokenizer import DEFAULT_FILE


@pytest.fixture
def random():
    return Random(11)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def encode(tokenizer_dir):
    """Return a reference encoder that maps text to token ids using `tokenizers` directly."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
