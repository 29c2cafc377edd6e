import pytest


@pytest.fixture
def documents(spark):
    """A function from ``{id: text}`` or ``(id, text)`` pairs to a table with columns that may clash."""

    def make(rows):
        rows = list(rows.items()) if isinstance(rows, dict) else rows
        schema = "doc_id bigint, text string, lang string, source string, n bigint, name string, size int, id int"
        return spark.createDataFrame([(i, t, None, None, None, "x", 1, 2) for i, t in rows], schema)

    return make


@pytest.fixture
def prose():
    """A function that makes up repeatable text of ``n`` words."""
    import random

    def make(n, seed=0):
        draw = random.Random(seed)
        return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 8))) for _ in range(n))

    return make
