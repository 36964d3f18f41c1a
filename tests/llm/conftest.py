"""Small document tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, size int, doc string"
os.environ["PYTHONPATH"] = os.pathsep.join(
    filter(None, [os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH")]))


def prose(seed: int, words: int) -> str:
    """Invented words, many of them repeated."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeionrst") for _ in range(rng.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """(doc_id, text, lang, source, and two columns whose names operators use themselves)."""
    texts = [None, "", " \n\t", "?! 12", "Ünï", "a", "a b", "B  a", *(prose(n, 40) for n in range(12))]
    texts += [prose(3, 40), prose(3, 40), prose(4, 40) + " tail", prose(99, 9000), "x" * 5000, "ab" * 300, "a  b\n" * 200]
    return [(n, t, ("en", "de", None)[n % 3], (None, "b", "a", "a", "a")[n % 5], n, "d") for n, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)
