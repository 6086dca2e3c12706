import pytest

from quadbyte.llm.jobs import RANK_FILE, TOKENIZER_FILE, get_tokenizer_path


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return get_tokenizer_path(RANK_FILE)


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return get_tokenizer_path(TOKENIZER_FILE)
