import pytest

from tests import conftest as shared

data_root, small_dir, spark = shared.data_root, shared.small_dir, shared.spark

# Made-up documents: repeated rows and ids, ties, nulls, white space of all kinds, and a long text.
ODD_TEXTS = [
    (5, "one two  three\tfour", "a"), (3, "one two three four", "b"), (3, "one two three four", "b"), (9, None, None),
    (None, "", "a"), (7, "", None), (8, "word " * 3000, "c"), (1, "Ünïcode ß 漢字 don't 42,000 x@y.z 😀", "c"), (None, "lone", "d"),
    (2, "\n \x0b", "d"), (4, "Some one's text, with ends...", "a"), (6, "some ONE'S text, with ends...", "a"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The documents above, with columns whose names operators also use inside."""
    rows = [(i, t, s, 0, None, "x") for i, t, s in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, hash string, part string")
