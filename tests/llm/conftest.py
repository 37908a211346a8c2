import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (id, text) or (id, text, source) rows, with
    columns that clash with names the operations use themselves."""

    def build(rows):
        rows = [(*r, None)[:3] for r in rows]
        return spark.createDataFrame(
            [(*r, "kept", -1, 0.5) for r in rows],
            "doc_id long, text string, source string, id string, row int, score double",
        )

    return build


# Made up for the tests: nulls, no words, odd white space, other scripts, ties,
# repeated rows, and an id with two texts.
ODD = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "One  two\tTHREE\nfour"),
    (5, "One  two\tTHREE\nfour"),
    (5, "another text under the same id"),
    (None, "no id here, but words there are"),
    (None, None),
    (7, "été naïve 北京   　 ÀÉ x" * 3),
    (8, "word " * 3000),
]


@pytest.fixture(scope="session")
def odd_rows():
    return ODD
