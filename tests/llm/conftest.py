import base64
import os

import pytest
import tiktoken

from tillroll.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec
from tillroll.llm.queries import RANK_FILE


@pytest.fixture(scope="session")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@pytest.fixture(scope="session")
def codec(rank_file):
    return BytePairCodec.from_file(rank_file)


@pytest.fixture(scope="session")
def library_encoding(rank_file):
    with open(rank_file, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
