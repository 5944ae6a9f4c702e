import hashlib
import os
import random

import pytest

ODD_TEXTS = [None, "", " ", "\n\n", "a", "Ünï ©ödé 漢字 😀", "word " * 3000, "same text here", "same text here", "x\0y"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, ties, repeated rows, and columns named like results."""
    rows = [(i // 2 * 2 if i > 6 else i, t, "en", "s", 1, 5) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id", None, None, None, None), rows[4], rows[4]]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, token_ids int")


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def sha():
    return lambda x: hashlib.sha256(x if isinstance(x, bytes) else x.encode()).hexdigest()


@pytest.fixture(scope="session")
def ordered():
    return lambda rows: sorted(tuple((x is not None, x) for x in r) for r in rows)
