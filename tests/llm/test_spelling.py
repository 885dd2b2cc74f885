"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from loadrecon.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int], ratio: int) -> list[tuple]:
    forms, rows = {}, []
    for word, n in counts.items():
        around = [other for other in counts if near(word, other)]
        usual = min(around, key=lambda other: (-counts[other], other), default=None)
        forms[word] = (len(around), usual if usual and counts[usual] >= ratio * n else None)
    for word, (n_near, form) in forms.items():
        root = word
        while forms[root][1]:
            root = forms[root][1]
        rows.append((word, form, root, counts[word], n_near, form and counts[form]))
    return sorted(rows, key=str)


@pytest.mark.parametrize("filter_bytes", [32 << 20, 500])
def test_forms_and_roots(spark, filter_bytes):
    """Chains of forms, ties, repeated letters, letters beyond 16 bits; also with filters in many rounds."""
    draw = random.Random(3)
    counts = {"".join(draw.choices("abé\U0001f600", k=draw.randint(1, 7))): draw.choice([1, 2, 3, 20, 30, 200, 5000]) for _ in range(400)}
    counts |= {"aaaaaaaa": 2, "aaaaaaaaa": 20, "z" * 3000: 5, "z" * 2999: 50}
    words = spark.createDataFrame([(word, n, "mine") for word, n in counts.items()], "word string, n long, root string")
    found = spelling.group_variants(words, ratio=10, filter_bytes=filter_bytes).collect()
    assert sorted(map(tuple, found), key=str) == expected(counts, 10)


def test_words_of_whole_texts(odd_docs, odd_texts):
    counts = Counter(word for text in odd_texts.values() for word in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")))
    found = {row.word: row.n for row in spelling.count_words(odd_docs, min_length=5).collect()}
    assert found == {word: n for word, n in counts.items() if len(word) >= 5 and n >= 2}


def test_no_words(spark, no_docs):
    assert spelling.group_variants(spelling.count_words(no_docs)).collect() == []
    with pytest.raises(ValueError):
        spelling.group_variants(spelling.count_words(no_docs), ratio=1)
