"""Fixtures for the published tokenizer, used as the reference for all token ids."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from forecourt.llm.tokenization import read_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """Return a function that tokenizes a text in one call, appends extra ids and returns bytes."""

    def encode(text, *extra_ids):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, *extra_ids], "<u4").tobytes()

    return encode
