"""Small invented documents with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

FIELDS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, removed int"


def words(seed: int, n: int) -> str:
    """Made-up prose."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(("an", "the", "or", "is", "ed", "é", "ß")) for _ in range(rng.randint(1, 4)))
                    + rng.choice(("", "", "", ".")) for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Nulls, empty and very long texts, copies, near copies, repeated rows and clashing columns."""
    base, passage = words(1, 300), words(2, 80)
    texts = {
        1: base, 2: base, 3: base.replace("the", "The", 3), 4: base + " " + words(3, 2), 5: None, 6: "", 7: "  \n\t ",
        8: "One", 9: "two words", 10: words(4, 120) + "\n" + passage + "\n" + words(5, 90),
        11: words(6, 60) + " " + passage + " " + words(7, 60), 12: words(8, 30_000), 13: "a" * 5000,
        14: "x  y \n\n z <|endoftext|> it's 12,5 　  end ", 15: words(9, 50), 16: "𝔘nicode 😀 " * 40}
    made = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None, "clash", 7)
            for i, t in texts.items()]
    return [*made, made[14], (None, words(10, 40), "en", "s1", 1, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, FIELDS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], FIELDS)
