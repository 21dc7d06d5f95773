"""Small made-up tables with the odd rows that every operation has to cope with."""

import pytest
from made_up import PROSE, documents


@pytest.fixture(scope="session")
def odd_rows():
    """Made up for the tests: nulls in each column, repeats, ties, empty, blank and very long texts."""
    return [
        (1, PROSE, "en", "a"), (1, PROSE, "en", "a"), (2, PROSE, "en", "b"), (3, None, "en", "a"),
        (4, "", None, "a"), (5, " \t\n ", "en", None), (None, PROSE + " again", "en", "a"),
        (None, None, None, None), (None, "une phrase dans une autre langue", "fr", "b"),
        (6, "word " * 200_000, "en", "a"), (7, "x" * 300_000, "en", "b"), (8, "é ü 42 \x00 !?", "de", "a"),
        (-9, "THE QUICK brown fox", "en", "ä"), (10, "12345 --- ...", "en", "")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return documents(spark, odd_rows)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
