"""Every column of the jobs over corpus tables, against plain Python on a small table."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadrecon.llm import queries
from test_documents import components, lower, simhash_of, without_repeats

VOCABULARIES = os.environ["TOKENIZER_DIR"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables_dir(spark, odd_docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    draw = np.random.default_rng(0)
    vectors = [(i, [float(x) for x in draw.normal(size=4)]) for i in range(0, 400, 4)] + [(500, None), (600, [1.0, math.nan, 0.0, 0.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    urls = [(1, "http://A.net/x?y"), (2, "http://example.NET/en/1"), (3, "x"), (4, None), (5, "https://a.example.com/de/#b"), (6, "http://b.org/fr/"), (7, "http://b.org/")]
    spark.createDataFrame(urls, "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    return folder


def rows_of(df) -> dict[int, tuple]:
    rows = df.collect()
    found = {row[0]: tuple(row)[1:] for row in rows}
    assert len(found) == len(rows)
    return found


def test_encoded_and_counted_documents(spark, tables_dir, odd_texts):
    library = Tokenizer.from_file(os.path.join(VOCABULARIES, "byte_bpe_50k.json"))
    encoded, counted = {}, {}
    for doc_id, text in odd_texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        encoded[doc_id] = len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))
        counted[doc_id] = len((text or "").encode()), len(ids), len(ids) > 512
    assert rows_of(queries.encoded_documents(spark, tables_dir)) == encoded
    assert rows_of(queries.counted_documents(spark, tables_dir)) == counted


def test_packed_documents(spark, tables_dir, odd_texts):
    library = Tokenizer.from_file(os.path.join(VOCABULARIES, "word_bpe_49k.json"))
    ids = {doc_id: np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4") for doc_id, text in odd_texts.items()}
    rows = sorted(queries.packed_documents(spark, tables_dir).collect(), key=lambda row: (row.doc_id, row.start))
    assert Counter({doc_id: len(own) for doc_id, own in ids.items()}) == sum((Counter({row.doc_id: row.length}) for row in rows), Counter())
    for row in rows:
        own = ids[row.doc_id]
        assert row.ids_crc32 == crc32(own[row.start : row.start + row.length].tobytes()) and row.doc_tokens == len(own) and row.offset == 0
    assert len({row.sequence_id for row in rows}) == len(rows)


def test_documents_without_repeats(spark, tables_dir, odd_texts):
    expected = {doc_id: (n, n - len(kept), sha(" ".join(kept))) for doc_id, (n, kept) in without_repeats(odd_texts, 13).items()}
    assert rows_of(queries.documents_without_repeats(spark, tables_dir)) == expected


def test_near_duplicate_groups(spark, tables_dir, odd_texts):
    values = {doc_id: simhash_of(text) for doc_id, text in odd_texts.items()}
    groups = components(values, 2)
    assert rows_of(queries.near_duplicate_groups(spark, tables_dir)) == {doc_id: (f"{values[doc_id]:016x}", groups[doc_id]) for doc_id in values}


def test_scored_documents(spark, tables_dir, odd_texts):
    held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id in odd_texts}
    tokens = {doc_id: [*WORD.findall(lower(text or "")), None] for doc_id, text in odd_texts.items()}
    counts = Counter(token for doc_id, own in tokens.items() if not held_out[doc_id] for token in own)
    total = sum(counts.values())
    found = rows_of(queries.scored_documents(spark, tables_dir))
    assert found.keys() == tokens.keys()
    for doc_id, own in tokens.items():
        *exact, base, score = found[doc_id]
        assert exact == [held_out[doc_id], len(own), sum(counts[token] > 0 for token in own), total]
        assert math.isclose(base, sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in own), rel_tol=1e-9)
        assert -math.inf < score < 0


def test_document_languages(spark, tables_dir, odd_texts):
    found = rows_of(queries.document_languages(spark, tables_dir))
    assert found.keys() == odd_texts.keys()
    for doc_id, text in odd_texts.items():
        held_out, language, score = found[doc_id]
        assert held_out == (crc32(str(doc_id).encode()) % 4 == 2) and 0 <= score <= 1
        assert language in ({"en", "de"} if any(map(str.isalpha, text or "")) else {"und"})


def test_nearest_vectors(spark, tables_dir):
    vectors = {row.vec_id: [math.floor(1024 * x) for x in row.embedding] for row in spark.read.parquet(f"{tables_dir}/embeddings.parquet").where("vec_id < 500").collect()}
    expected = []
    for query in range(0, 400, 100):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], own)), i) for i, own in vectors.items() if i != query)[:10]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, tables_dir).collect())) == expected


def test_judged_pages(spark, tables_dir):
    assert rows_of(queries.judged_pages(spark, tables_dir)) == {
        1: ("a.net", "/x", "net/", "block"), 2: ("example.net", "/en/1", "example.net/en/", "allow"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("a.example.com", "/de/", "example.com/de/", "block"), 6: ("b.org", "/fr/", "org/fr/", "allow"), 7: ("b.org", "/", None, "allow")}
