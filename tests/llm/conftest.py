"""Fixtures for the tokenizer and the tiktoken reference encoding it must match."""

import pytest
import tiktoken

from fareline.llm.bpe import Tokenizer
from fareline.llm.bpe_batches import BatchEncoder
from fareline.llm.pieces import PRETOKENIZE_PATTERN


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.fixture(scope="session")
def encoder(tokenizer: Tokenizer) -> BatchEncoder:
    return BatchEncoder(tokenizer)


@pytest.fixture(scope="session")
def expected_ids(tokenizer: Tokenizer):
    reference = tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZE_PATTERN.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: reference.encode_ordinary(text or "")
