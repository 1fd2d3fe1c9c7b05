"""Reference tokenizer from the ``tokenizers`` library, used to validate our implementation."""

import os

import pytest
from tokenizers import Tokenizer

from barwright.llm.bpe import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
