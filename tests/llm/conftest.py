import os

import pytest

#: Rows with every oddity at once: null and empty texts, null and repeated ids, repeated rows.
ODD = [(1, None), (2, ""), (None, "no id"), (3, "one word"), (3, "same id"), (4, "a copy"), (4, "a copy"), (5, " \n\t ")]


@pytest.fixture(scope="session")
def odd(spark):
    """Odd documents, with further columns whose names operators use themselves."""
    rows = [(i, t, None if t is None else "en", n, "x") for n, (i, t) in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, length int, score string")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
