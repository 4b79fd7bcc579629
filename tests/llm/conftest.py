import os

import pytest
from tokenizers import Tokenizer

from tamiz.llm.queries import TOKENIZER_FILE, load_default_tokenizer
from tests.compare import table


@pytest.fixture(scope="session")
def corpus(data_dir):
    return table(data_dir, "documents")


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_default_tokenizer(spark)


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that encodes a whole text directly with `tokenizers` and appends the EOS token id."""
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]
