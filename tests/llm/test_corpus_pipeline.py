"""Stages of the corpus pipeline on tables with odd rows."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_texts_without_a_letter_go_even_if_no_language_is_named(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en"), (3, "12 !?", None), (4, "", None), (5, "слово", None)], SCHEMA)
    assert sorted(row.doc_id for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 5]


def test_one_row_of_every_group_of_near_duplicates_stays(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(30)) for word in ("red", "blue", "green"))
    rows = [(1, one, "a"), (1, two, "b"), (2, one, "c"), (None, three, "d"), (None, three, "d"), (3, two.upper(), "e"), (1, two.upper(), "f")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(row.lang for row in kept) == ["a", "d", "f"]  # capitals sort before small letters
