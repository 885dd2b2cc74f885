"""URL rules, archive audits, vector search and the pipeline against brute force."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadrecon.llm import url_filter, vector_search, warc

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("example.com", "", "allow"),
    ("org", "/fr/", "allow"), ("bad.org", "", "allow"), ("bad.org", "", "block"), (None, "/", "block"),
]
URLS = [
    None, "", "no scheme", "http://", "http://EXAMPLE.net/en/1", "http://a.example.net/EN/1", "https://x.net", "https://x.net/", "https://x.net?/",
    "ftp://notexample.com/de/", "http://www.example.com/de/a?b=/en/", "http://example.com/en", "http://bad.org/fr/x#y", "http://fr.org/fr/", "a://b://c.net/",
    "http://example.com\n/de/", "http://..net/", "http://example.com:80/de/",
]


def judge(url: str | None) -> tuple[str, str, str | None, str]:
    """Host, path, longest rule and verdict, rule by rule."""
    _, found, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]+", lambda x: x[0].lower(), host)
    fits = [(len(h + p), v, h + p) for h, p, v in RULES if h and (host == h or host.endswith(f".{h}")) and path.startswith(p)]
    return (host, path, max(fits)[2], max(fits)[1]) if found and fits else (host, path, None, "allow")


@pytest.mark.parametrize("keys_per_cascade", [20_000_000, 2])
def test_urls_get_the_longest_rule(spark, monkeypatch, keys_per_cascade):
    monkeypatch.setattr(url_filter, "KEYS_PER_CASCADE", keys_per_cascade)
    pages = spark.createDataFrame([(i, url, "mine") for i, url in enumerate(URLS * 2)], "page_id long, url string, verdict string")
    rows = url_filter.judge_urls(pages, spark.createDataFrame(RULES, url_filter.RULES_SCHEMA)).collect()
    assert {row.page_id: tuple(row)[1:] for row in rows} == {i: judge(url) for i, url in enumerate(URLS * 2)}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    rules = spark.createDataFrame([], url_filter.RULES_SCHEMA)
    assert [tuple(row) for row in url_filter.judge_urls(pages, rules, default="block").collect()] == [(1, "a.net", "/", None, "block")]
    assert url_filter.judge_urls(pages.limit(0), spark.createDataFrame(RULES, url_filter.RULES_SCHEMA)).collect() == []


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where("cast(substring(key, 2) as int) % 10 = 3")
    levels = url_filter.build_cascade(listed, universe, bits_per_key=3)  # many false positives, so several levels
    keys = [f"k{i}" for i in range(5000)]
    assert len(levels) > 2
    assert url_filter._contains(levels, keys).tolist() == [i % 10 == 3 for i in range(5000)]


def test_audit_finds_every_difference(spark):
    # The replica is damaged on purpose.
    left = {("a", i * 70_000): b"record %d" % i for i in range(60)} | {("b", 0): b"", ("b", 5): None, ("c", 1): b"x"}
    right = dict(left) | {("a", 70_000): b"changed", ("b", 5): b"", ("b", 9): b"new", ("d", 0): b"file"}
    del right["a", 140_000], right["c", 1]
    table = lambda rows: spark.createDataFrame([(*key, record, 1) for key, record in rows.items()], "file string, offset long, record binary, hash int")
    found = {(row.file, row.offset): row.finding for row in warc.audit_replicas(table(left), table(right)).collect()}
    assert found == {("a", 70_000): "changed", ("a", 140_000): "missing right", ("b", 9): "missing left", ("c", 1): "missing right", ("d", 0): "missing left"}
    assert warc.audit_replicas(table(left), table(left)).collect() == []


def test_records_name_their_length(spark):
    body = "<p>é</p>"
    row = spark.createDataFrame([("http://a/\r\nX: y", body)], "url string, html string").select(
        warc.response_record(F.col("url"), F.col("html"), F.lit("<urn:1>"), F.lit("2024-01-01T00:00:00Z")).alias("record")).first()
    head, _, rest = bytes(row.record).partition(b"\r\n\r\n")
    assert b"WARC-Target-URI: http://a/X: y\r\n" in head and head.endswith(b"Content-Length: %d" % len(body.encode()))
    assert rest == body.encode() + b"\r\n\r\n"


@pytest.mark.parametrize("steep", [0.0, 2.0])
def test_pruning_loses_no_result(monkeypatch, steep):
    """By coordinates or by lengths alone, whatever reaches the threshold stays."""
    monkeypatch.setattr(vector_search, "STEEP", steep)
    draw = np.random.default_rng(4)
    vectors = np.floor(100 * draw.normal(size=(300, 8)) * draw.exponential(size=(300, 1)))
    bucket, pruned = vector_search.Bucket(np.arange(300), vectors), 0
    for query in range(0, 300, 7):
        scores = vectors @ vectors[query]
        least = np.sort(scores)[-5]
        ids, found = bucket.search(-1, vectors[query], least, 300)
        assert sorted(ids) == np.flatnonzero(scores >= least).tolist() and sorted(found) == sorted(scores[scores >= least])
        pruned += 300 - len(bucket.ids[bucket.candidates(vectors[query], least)])
    assert pruned > 0


def test_search_is_exact(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 50)
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(400, 6)) * draw.exponential(size=(400, 1))
    vectors[100:220] = vectors[100]  # a third are the same vector
    vectors[5], vectors[10] = 0, -vectors[100]
    rows = [(i, [float(x) for x in vector], 0) for i, vector in enumerate(vectors)]
    rows += [(500, None, 0), (510, [], 0), (520, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0), (530, [math.nan] * 6, 0), (540, [math.inf] * 6, 0)]
    table = spark.createDataFrame(rows, "id long, vector array<double>, score int")
    found = sorted(map(tuple, vector_search.top_products(table, F.col("id") % 10 == 0, 7).collect()))
    whole = np.floor(1024 * vectors).astype(np.int64)
    expected = []
    for query in range(0, 400, 10):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:7]
        expected += [(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)]
    assert found == expected


def test_search_with_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "id long, vector array<double>")
    assert [tuple(row) for row in vector_search.top_products(table, F.col("id") == 0, 5).collect()] == [(0, 1, 1, 1024 * 1024)]
    assert vector_search.top_products(table.limit(0), F.lit(True), 5).collect() == []


def test_search_with_mixed_widths_and_large_numbers(spark):
    """Vectors meet only those of their own width; scores beyond 2**53 stay exact."""
    vectors = {0: [1e5, 2e5], 1: [1e5 + 1 / 1024, 2e5], 2: [3.0], 3: [5.0], 10: [1.0] * 3, 11: [1e6, -1e6], 12: [1e6, 1e6]}
    table = spark.createDataFrame(list(vectors.items()), "id long, vector array<double>")
    whole = {i: [math.floor(1024 * x) for x in vector] for i, vector in vectors.items()}
    expected = []
    for query in (0, 2, 10, 12):
        scores = [(-sum(a * b for a, b in zip(whole[query], own)), i) for i, own in whole.items() if i != query and len(own) == len(whole[query])]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores), 1)]
    assert sorted(map(tuple, vector_search.top_products(table, F.col("id") % 2 == 0, 9).collect())) == sorted(expected)
    with pytest.raises(Exception, match="64 bits"):
        huge = spark.createDataFrame([(0, [1e7]), (1, [1e7])], "id long, vector array<double>")
        vector_search.top_products(huge, F.lit(True), 1).collect()


def test_own_columns_pass_through_the_pipeline_stages(spark):
    """Columns named as the operators' results stay as they were."""
    text = " ".join(f"word{i}" for i in range(40))
    fields = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, lang_score int, n_words int, n_removed string"
    docs = spark.createDataFrame([(i, f"{text} {'abcd'[i]}" if i else text, "en", "src", 9, "mine", 7, 8, "own") for i in range(3)], fields)
    for _, stage in (corpus_pipeline.STAGES[0], corpus_pipeline.STAGES[2]):
        rows = stage(spark, docs, "").collect()
        assert rows and {tuple(row)[5:] for row in rows} == {("mine", 7, 8, "own")}


def test_pipeline_stages_take_effect(spark):
    draw = np.random.default_rng(2)
    prose = lambda: " ".join("".join(draw.choice(list("abcdefgh"), 6)) for _ in range(200))
    first, second = prose(), prose()
    passage = " ".join(first.split()[20:60])
    rows = [(1, first, "en"), (2, first, "en"), (3, f"{second} {passage}", None), (4, "12 34", "en"), (5, None, "en"), (6, prose(), "en")]
    docs = spark.createDataFrame([(*row, "src", len(row[1] or "")) for row in rows], "doc_id long, text string, lang string, source string, n_chars long")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        docs = kept.checkpoint() if spark.sparkContext.getCheckpointDir() else kept.cache()
        ids.append(sorted(row.doc_id for row in docs.collect()))
    assert ids == [[1, 2, 3, 6], [1, 3, 6], [1, 3, 6]]
    left = {row.doc_id: row for row in docs.collect()}
    assert left[1].text == first and left[3].text == second and left[3].lang == "en" and left[3].n_chars == len(second)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert sorted(row.doc_id for row in packed.select("doc_id").distinct().collect()) == [1, 3, 6]
