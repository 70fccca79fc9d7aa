import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, score string, tag int, node string, run int, features string, copy int"


def prose(seed, n):
    """Made-up words, for tests only."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


def table(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), None, "x", 1, "n", 2, "f", 3) for i, t, lang, source in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd(spark):
    """Nulls, empty and very long texts, repeated rows, one id on two texts, and texts without a letter."""
    base = prose(1, 80)
    rows = [(1, base, "en", "a"), (2, base, "en", "a"), (2, base, "en", "a"), (3, None, None, None), (4, "", "fr", "a"), (5, "  \n\t ", "fr", "b"),
            (None, base, "en", "b"), (None, "only this", None, None), (6, "one text", "de", "b"), (6, "another text", "de", "b"),
            (7, prose(2, 60_000), "en", "a"), (8, "x" * 150_000, "en", "a"), (9, "12345 !?", "es", "a"), (10, "naïve 漢字 🙂 " * 40, "fr", "c"), (11, "\x00\x1c a \x85b", "en", "c")]
    return table(spark, rows)


@pytest.fixture(scope="session")
def none(odd):
    return odd.limit(0)
