"""Token counts against the tokenizers library."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from loadrecon.llm import bpe, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def assert_counted(docs, texts, **sizes):
    library = Tokenizer.from_file(FILE)
    rows = token_counts.count_tokens(docs, FILE, **sizes).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False))), row.doc_id


@pytest.mark.parametrize("sizes", [{}, {"long_chars": 100, "chunk_chars": 90, "overlap_chars": 40}])
def test_counts_agree_with_the_tokenizer(odd_docs, odd_texts, sizes):
    """The second case cuts most texts, among them one that is a single word of 5,000 letters."""
    assert_counted(odd_docs, odd_texts, **sizes)


def test_chunks_cut_anywhere_splice_exactly(spark):
    """Special tokens, contractions, white space and scripts without spaces at every chunk border."""
    mixture = "it's  <|endoftext|>we'll \n\n\t see 3.500 m³,Привет мир。漢字かな、交じり文。　x\x1c y \U0001f600\U0001f600 "
    texts = {i: "." * i + mixture * 30 for i in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert_counted(docs, texts, long_chars=200, chunk_chars=130, overlap_chars=60)


def test_copies_of_long_texts_and_rows_without_an_id(spark):
    text = "one two three " * 100
    rows = [(1, text), (1, text), (None, text), (2, text + "x y"), (None, None)]
    found = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), FILE, long_chars=500, chunk_chars=300, overlap_chars=50)
    n = len(Tokenizer.from_file(FILE).encode(text))
    assert sorted((row.doc_id or 0, row.n_tokens) for row in found.collect()) == [(0, 0), (0, n), (1, n), (1, n), (2, n + 1)]  # the last space goes to x


def test_no_documents(no_docs):
    assert token_counts.count_tokens(no_docs, FILE).collect() == []


@pytest.mark.parametrize("text", [
    " " * 1_100_000 + "a", "b" + "\n" * 1_100_000, "x" + " " * 100_000 + "<|endoftext|> a", "x" + "　" * 100_001 + "。", " " * 99_999 + "a"])
def test_long_white_space(text):
    """Runs that the split pattern's matcher gives up on."""
    coder = bpe.coder_of(FILE)
    ids = Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids
    assert b"".join(i.to_bytes(4, "little") for i in ids) == coder.encode(text.encode())
    assert coder.count(text.encode()) == len(ids)
