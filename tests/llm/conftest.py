import string

import pytest

DOCS = "doc_id long, text string, lang string, id string, size int, key string, digest string"


@pytest.fixture
def make_docs(spark):
    """Documents from a list of texts, with extra columns named like those that the operators use inside."""
    def make(texts, first=0):
        rows = [(first + k, t, None, "x", 1, "y", "z") for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)
    return make


@pytest.fixture
def words():
    """A function giving ``n`` made-up words that no other start shares."""
    return lambda start, n: [f"{string.ascii_lowercase[k % 26]}{start + k}w" for k in range(n)]
