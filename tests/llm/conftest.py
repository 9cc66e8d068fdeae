import pytest
from tokenizers import Tokenizer

from epispark.llm import jobs


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return jobs.tokenizer_path(jobs.PACKING_TOKENIZER)


@pytest.fixture(scope="session")
def word_bpe() -> str:
    return jobs.tokenizer_path(jobs.TOKEN_FILE_TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids(byte_bpe, word_bpe):
    """Return a function that computes reference token IDs by encoding the full text with ``tokenizers`` directly."""
    tokenizers = {path: Tokenizer.from_file(path) for path in (byte_bpe, word_bpe)}
    return (
        lambda path, text: tokenizers[path]
        .encode(text or "", add_special_tokens=False)
        .ids
    )
