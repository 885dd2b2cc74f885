"""Spelling variants: rare words next to a much more frequent one, one edit away.

Every word generates its deletions and replacements and asks Bloom filters of the
vocabulary for them, one filter for each word length. Only what a filter takes for a word
is joined to the vocabulary, which removes the false positives. A pair of words is
generated from one side only (the longer word deletes, the one with the smaller letter
replaces) and then counts for both.

The filters are broadcast, in several rounds if they are larger together than one
broadcast may be: a word's hash says in which round its filter bits are.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadrecon.llm.batches import pieces, texts_of
from loadrecon.session import ensure_checkpoint_dir, fresh_output_dir

#: Runs of letters, by default those of Western European languages.
WORD = "[A-Za-zÀ-ÿ]+"
#: Distinct words that a task counts before it hands its counts on.
COUNTED_WORDS = 100_000
#: A filter block is one 64-bit number that stands for two words on average; each sets six bits.
BLOCK_WORDS, WORD_BITS = 2, 6
#: Edits whose hashes are held at once.
EDITS_AT_ONCE = 1 << 19

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def count_words(docs: DataFrame, *, word: str = WORD, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Count the words of all whole texts: word and n.

    Words are the longest runs that `word` matches, with A to Z in lower case. Words of
    fewer than min_length characters or min_count occurrences are left out. A null text has
    no words; other columns than text are ignored.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern, counts = re.compile(word), Counter()
        for batch in pieces(batches, max_bytes=1 << 20):
            for text in texts_of(batch):
                counts.update(found for found in pattern.findall(text.encode().lower().decode()) if len(found) >= min_length)
            if len(counts) > COUNTED_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def bits_of(hashes: np.ndarray) -> np.ndarray:
    """The bits that mixed hashes set in their block."""
    masks = np.zeros_like(hashes)
    for i in range(WORD_BITS):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return masks


def block_of(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return (hashes >> np.uint64(36)) % np.uint64(blocks)


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and characters of the words of each length, as matrices of code points."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        chars = np.frombuffer("".join(words[i] for i in places).encode("utf-32-le"), "<u4").reshape(-1, length)
        yield places, chars.astype(np.uint64)


def powers(length: int) -> np.ndarray:
    return np.array([pow(BASE, i + 1, 1 << 64) for i in range(length)], np.uint64)


def edits(chars: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of all deletions and of all replacements by a greater letter.

    Yields the letter (0 for deletions), the hashes (a row for each word, a column for each
    place) and which of them count.
    """
    weights = powers(chars.shape[1])
    parts = chars * weights
    whole = parts.sum(axis=1, dtype=np.uint64, keepdims=True)
    upto = np.cumsum(parts, axis=1, dtype=np.uint64)
    first = np.ones(chars.shape, bool)  # deleting any of several equal neighbours gives the same word
    first[:, 1:] = chars[:, 1:] != chars[:, :-1]
    yield 0, mixed(upto - parts + (whole - upto) * np.uint64(INVERSE)), first
    for letter in alphabet:
        yield int(letter), mixed(whole + (letter - chars) * weights), chars < letter


def near_words(words: DataFrame, *, filter_bytes: int = 32 << 20) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced character.

    `words` needs word and n, each word once, and is read several times. Returns word, n,
    near and near_n, each pair in both orders. The filters of one round take about
    filter_bytes at most.
    """
    spark = words.sparkSession
    sizes = {row["length"]: row["count"] for row in words.groupBy(F.char_length("word").alias("length")).count().collect()}
    chars = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
    alphabet = np.array(sorted(ord(row["letter"]) for row in chars.where("letter != ''").collect()), np.uint64)
    rounds = max(1, math.ceil(sum(sizes.values()) * 8 / BLOCK_WORDS / filter_bytes))
    blocks = {length: math.ceil(count / rounds / BLOCK_WORDS) for length, count in sizes.items()}

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in by_length(batch.column("word").to_pylist()):
                hashes = mixed((codes * powers(codes.shape[1])).sum(axis=1, dtype=np.uint64))
                length = codes.shape[1]
                yield pa.RecordBatch.from_pydict({
                    "round": (hashes % np.uint64(rounds)).astype(np.int32), "length": np.full(len(hashes), length, np.int32),
                    "block": block_of(hashes, blocks[length]).astype(np.int64), "bits": bits_of(hashes).view(np.int64)})

    placed = words.select("word").mapInArrow(place, "round int, length int, block long, bits long")
    filled = placed.groupBy("round", "length", "block").agg(F.bit_or("bits").alias("bits"))
    candidates = fresh_output_dir(spark, "spelling")
    filters_path = f"{candidates}/filters"
    filled.write.partitionBy("round").parquet(filters_path)
    for turn in range(rounds):
        filters = {length: np.zeros(count, np.uint64) for length, count in blocks.items()}
        own = spark.read.schema("length int, block long, bits long, round int").parquet(filters_path).where(F.col("round") == turn).select("length", "block", "bits").toArrow()
        lengths, at, bits = (own.column(name).to_numpy() for name in ("length", "block", "bits"))
        for length, blocked in filters.items():
            here = lengths == length
            blocked[at[here]] = bits[here].view(np.uint64)
        shared = spark.sparkContext.broadcast(filters)

        def probe(batches: Iterable[pa.RecordBatch], turn: int = turn, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("word").to_pylist()
                for places, codes in by_length(texts):
                    step = max(1, EDITS_AT_ONCE // codes.shape[1])
                    for start in range(0, len(codes), step):
                        some = places[start : start + step]
                        rows, found = [], []
                        for letter, hashes, counts in edits(codes[start : start + step], alphabet):
                            blocked = shared.value.get(codes.shape[1] - (not letter))
                            if blocked is None:
                                continue
                            masks = bits_of(hashes)
                            hits = counts & (blocked[block_of(hashes, len(blocked))] & masks == masks)
                            if rounds > 1:
                                hits &= hashes % np.uint64(rounds) == np.uint64(turn)
                            for row, at in zip(*map(np.ndarray.tolist, np.nonzero(hits))):
                                text = texts[some[row]]
                                rows.append(int(some[row]))
                                found.append(text[:at] + (chr(letter) if letter else "") + text[at + 1 :])
                        if rows:
                            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, pa.array(found, pa.string())], ["word", "n", "near"])

        words.select("word", "n").mapInArrow(probe, "word string, n long, near string").write.mode("append").parquet(f"{candidates}/found")
        shared.destroy()

    vocabulary = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = spark.read.parquet(f"{candidates}/found").join(vocabulary, "near")
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: where following the forms from each word ends. No form leads back to a word."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        longer = reached.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved"))
        longer = longer.checkpoint()
        reached = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return reached


def group_variants(words: DataFrame, *, ratio: int = 10, filter_bytes: int = 32 << 20) -> DataFrame:
    """Name the usual form of every word that is a rare variant of another.

    `words` needs word and n, each word once; words must not be null or empty. Two words are
    near if they differ by one inserted, deleted or replaced character. The form of a word is
    its most frequent near word (of equally frequent ones the least in code-point order), if
    that occurs at least `ratio` times as often, and null otherwise; ratio must exceed 1.

    Returns word, form, root (where following the forms ends; the word itself if it has
    none), n, n_near (how many words are near) and form_n.
    """
    if ratio <= 1:
        raise ValueError("ratio must be greater than 1, or forms could lead in circles")
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    none: Column = F.lit(None)
    alone = words.select("word", "n", none.cast("string").alias("near"), none.cast("long").alias("near_n"))
    usual = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))))
    grouped = near_words(words, filter_bytes=filter_bytes).union(alone).groupBy("word", "n").agg(F.count("near").alias("n_near"), usual.alias("usual"))
    variant = -F.col("usual.less") >= ratio * F.col("n")
    told = grouped.select("word", F.when(variant, F.col("usual.form")).alias("form"), "n", "n_near", F.when(variant, -F.col("usual.less")).alias("form_n"))
    told = told.checkpoint()
    roots = last_forms(told.where("form is not null"))
    return told.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
