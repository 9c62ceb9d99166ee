"""Small invented documents that hold every odd case the operators define a result for."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, grp long, label int"


def invented_texts(count: int, seed: int = 3) -> list[str]:
    """Texts made up for the tests: random words, with shared passages, copies, near copies and repeated lines."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("abcdeéß") for _ in range(pick.randint(1, 7))) for _ in range(400)]

    def sentence(n: int) -> str:
        return " ".join(pick.choice(words) for _ in range(n))

    passage, lines = sentence(40), [sentence(9) for _ in range(4)]
    texts = []
    for i in range(count):
        parts = [sentence(pick.randint(5, 60)) for _ in range(3)]
        if i % 3 == 0:
            parts.insert(1, passage)
        if i % 4 == 0:
            parts += lines[pick.randint(0, 2):]
        if i % 5 == 4:
            copied = texts[pick.randrange(len(texts))].split(" ")
            copied[pick.randrange(len(copied))] = "changed"
            parts = [" ".join(copied)]
        if i % 7 == 6:
            parts = [texts[pick.randrange(len(texts))]]
        texts.append("\n".join(parts))
    return texts


@pytest.fixture(scope="session")
def rows() -> list[tuple[int, str | None]]:
    """(doc_id, text) with null, empty, blank, tiny, very long and repeated rows."""
    texts = [*invented_texts(60), None, "", " \n\t ", "one", "Two Words", "two words", "a b c d e",
             "x" * 5000, "again and again " * 3000, "UPPER lower\x0bvertical\x85next\xa0space  double"]
    found = [(7 * i % 101, text) for i, text in enumerate(texts)]
    return [*found, found[3]]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 0.5, 1, 2) for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
