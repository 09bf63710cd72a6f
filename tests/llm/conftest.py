import os

import pytest
import tokenizers

from askloom.llm.bpe import Tokenizer
from askloom.llm.jobs import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_tokenizer():
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
