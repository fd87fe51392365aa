import os

import pytest
from tokenizers import Tokenizer

from ledgerscope.llm.bpe.tokenizer import BpeTokenizer


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def tokenizer():
    return BpeTokenizer()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
