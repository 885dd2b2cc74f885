"""Small document tables for the corpus operators."""

from __future__ import annotations

import os
import random

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the operators' modules, wherever pytest was started.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id long, text string, lang string, n_words int, fingerprint string"


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Made-up texts: prose, copies, shared passages, and the odd cases among them."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeéñßxyz", k=draw.randint(1, 9))) for _ in range(400)]

    def prose(count: int) -> str:
        return " ".join(draw.choices(words, k=count))

    shared = prose(40)
    texts: dict[int, str | None] = {i: prose(draw.randint(1, 120)) for i in range(40)}
    texts |= {100 + i: f"{prose(20)}\n{shared} {prose(15)}" for i in range(6)}
    texts |= {200 + i: texts[3] for i in range(5)}
    texts |= {
        300: None, 301: "", 302: " \t\r\n ", 303: "x", 304: "123 456 !!", 305: "the " * 3000, 306: prose(12), 307: prose(13),
        308: f"{shared} {prose(5)}", 309: "Ä̈ İstanbul ΣΑΣ <|endoftext|> it's 3.5€ \U0001f600\U0001f600", 310: "a\x0bb\x0cc\x1cd",
        311: prose(9000), 312: texts[3].upper(), 313: "y" * 5000, 314: "   " + prose(30) + "   ", -5: texts[7],
    }
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as a table whose other columns clash with the names of results."""
    rows = [(doc_id, text, ["en", "de", None][doc_id % 3], 7, "mine") for doc_id, text in odd_texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
