import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, found string, hash string, n_words string"


def made_up_text(seed: int, n: int) -> str:
    """Invented words, so that texts with different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstuv") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows made up for the tests: nulls, empty and long texts, repeated rows and ids, clashing column names."""
    long = made_up_text(1, 30_000)
    rows = [
        (1, made_up_text(2, 120), "en", "a"),
        (1, made_up_text(2, 120), "en", "a"),
        (2, made_up_text(2, 120) + " more", "en", "a"),
        (3, None, None, None),
        (4, "", "en", "a"),
        (5, " \n\t ", "en", "b"),
        (6, "123 %% 456", "en", "b"),
        (7, long, "de", "b"),
        (None, made_up_text(3, 50), "de", None),
        (8, "one two", "fr", "c"),
        (9, "One\n two", "fr", "c"),
    ]
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
