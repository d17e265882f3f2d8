import pytest

from feedloom.llm.bpe import Tokenizer
from feedloom.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(TOKENIZER_FILE)
