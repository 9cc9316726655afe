import pytest
from pyspark.sql import Row

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or longer rows."""
    def make(rows, schema=SCHEMA):
        return spark.createDataFrame([(*r, *[None] * (5 - len(r))) for r in rows], schema)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: nulls, empty and very long texts, repeated rows and repeated ids."""
    words = " ".join(f"word{i % 977} of{i % 13}" for i in range(40_000))
    return [(1, "a plain text of some ten words to begin with here", "en", "web", 5), (2, None, None, None, None), (3, "", "en", "web", 0),
            (None, "a text without an id", "en", None, 1), (None, None, None, None, None), (4, words, "en", "books", 9), (5, words, "de", "books", 9),
            (6, " \t\n ", "en", "web", 1), (7, "same row", "en", "web", 1), (7, "same row", "en", "web", 1), (7, "same id, other text", "fr", "web", 1)]


@pytest.fixture(scope="session")
def as_set():
    return lambda df: sorted((tuple(r) if isinstance(r, Row) else r for r in df.collect()), key=repr)
