"""Near-duplicate documents by SimHash, found with a binary trie joined to itself.

Every text gets a 64-bit fingerprint. The distinct fingerprints form a binary trie, and
the trie is walked together with itself: a pair of nodes carries the number of bits in
which their prefixes differ and is dropped as soon as that number exceeds the allowed
distance. What is left at the leaves is exactly the pairs within the distance.

The first levels of the trie are walked by the plan: a fingerprint is sent to the tasks
of every pair of top nodes that it can take part in, which depends on the number of
levels only and not on how many documents are alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from loadrecon.llm.batches import pieces
from loadrecon.operators.components import connected_components
from loadrecon.session import fresh_output_dir

BITS = 64
#: Fingerprints that a top node may hold on average; four times as many nodes are made,
#: so that the work spreads evenly.
NODE_FINGERPRINTS = 20_000

_LOWER = bytes(range(256)).lower()  # lower-cases A to Z only


def fingerprint_of(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for a text without words.

    Letters A to Z are lower-cased and words are what white space separates. A text with
    fewer words than a shingle is one shingle. A bit is 1 if it is set in more than half
    of the shingles' XXH64 hashes.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts[:count].tolist(), ends[width - 1 :].tolist())),
        np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, 1 << 14):
        bits = np.unpackbits(hashes[at : at + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (long with the 64 bits) of every row; a null text has no words."""

    def fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            values = [fingerprint_of((text or "").encode(), shingle_words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(fingerprint, "doc_id long, fingerprint long")


def close_pairs(values: np.ndarray, left: np.ndarray, right: np.ndarray, distance: int, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted fingerprints within `distance` bits, by walking node pairs.

    `left` and `right` are the index ranges (start, end) of two nodes at `depth`, which may
    be the same node. Each pair of positions comes once.
    """
    differing = int(values[left[0]] >> np.uint64(BITS - depth) ^ values[right[0]] >> np.uint64(BITS - depth)).bit_count() if depth else 0
    todo = [(depth, np.array([[*left, *right, differing]], np.int64))]
    while todo:
        depth, pairs = todo.pop()
        small = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2]) <= 16
        if depth == BITS:
            small[:] = True
        for a, b in _leaf_pairs(values, pairs[small], distance):
            yield a, b
        pairs = pairs[~small]
        if not len(pairs):
            continue
        if len(pairs) > 1 << 17:  # walk one half after the other, to bound the memory
            todo += [(depth, pairs[: len(pairs) // 2]), (depth, pairs[len(pairs) // 2 :])]
            continue
        todo.append((depth + 1, _children(values, pairs, depth, distance)))


def _children(values: np.ndarray, pairs: np.ndarray, depth: int, distance: int) -> np.ndarray:
    """The pairs of child nodes that are still within the distance."""
    bit = np.uint64(1) << np.uint64(BITS - 1 - depth)
    middles = []
    for start, end in ((pairs[:, 0], pairs[:, 1]), (pairs[:, 2], pairs[:, 3])):
        one = values[start] & ~(bit - np.uint64(1)) | bit  # the least value of the node's right child
        middles.append(np.clip(np.searchsorted(values, one), start, end))
    (a0, a1, b0, b1, differing), (am, bm) = pairs.T, middles
    same = a0 == b0
    found = [np.stack([a0, am, b0, bm, differing], 1), np.stack([am, a1, bm, b1, differing], 1),
             np.stack([a0, am, bm, b1, differing + 1], 1), np.stack([am, a1, b0, bm, differing + 1], 1)[~same]]
    children = np.concatenate(found)
    return children[(children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3]) & (children[:, 4] <= distance)]


def _leaf_pairs(values: np.ndarray, pairs: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare what small nodes hold, bit by bit."""
    widths = pairs[:, 3] - pairs[:, 2]
    sizes = (pairs[:, 1] - pairs[:, 0]) * widths
    for rows in np.array_split(np.arange(len(pairs)), max(1, math.ceil(sizes.sum() / (1 << 20)))):
        own = np.repeat(rows, sizes[rows])
        place = np.arange(len(own)) - np.repeat(np.cumsum(sizes[rows]) - sizes[rows], sizes[rows])
        a = pairs[own, 0] + place // np.maximum(widths[own], 1)
        b = pairs[own, 2] + place % np.maximum(widths[own], 1)
        near = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= distance)
        near &= (pairs[own, 0] != pairs[own, 2]) | (a < b)
        if near.any():
            yield a[near], b[near]


def _spanning_links(values: np.ndarray, found: Iterator[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """Of all close pairs, only those that join two groups not yet joined."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    links = []
    for a, b in found:
        for x, y in zip(a.tolist(), b.tolist()):
            if (p := root(x)) != (q := root(y)):
                parent[max(p, q)] = min(p, q)
                links.append((x, y))
    return links


def trie_links(distinct: DataFrame, distance: int, levels: int) -> DataFrame:
    """Links (src, dst) between distinct fingerprints that keep all close ones connected.

    `levels` top levels of the trie are walked by the plan. Two fingerprints within the
    distance have top nodes within the distance, so they meet in the task of that node
    pair, which is named by its smaller node and the bits in which the nodes differ.
    """
    masks = [sum(1 << bit for bit in bits) for size in range(distance + 1) for bits in combinations(range(levels), size)]
    node = F.shiftrightunsigned("fingerprint", BITS - levels) if levels else F.lit(0).cast("long")
    sent = (
        distinct.select("fingerprint", node.alias("node"))
        .withColumn("mask", F.explode(F.array(*[F.lit(mask).cast("long") for mask in masks])))
        .select("fingerprint", F.least("node", F.col("node").bitwiseXOR(F.col("mask"))).alias("low"), "mask")
    )

    def join(key: tuple, table: pa.Table) -> pa.Table:
        values = np.sort(table.column("fingerprint").to_numpy().view(np.uint64))
        low, mask = key[0].as_py(), key[1].as_py()
        tops = values >> np.uint64(BITS - levels) if levels else np.zeros(len(values), np.uint64)
        left, right = (np.searchsorted(tops, [np.uint64(x), np.uint64(x + 1)]) for x in (low, low ^ mask))
        links = []
        if left[0] < left[1] and right[0] < right[1]:
            links = _spanning_links(values, close_pairs(values, left, right, distance, levels))
        ends = values.view(np.int64)[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"src": ends[:, 0], "dst": ends[:, 1]})

    return sent.groupBy("low", "mask").applyInArrow(join, "src long, dst long")


def near_duplicates(docs: DataFrame, *, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    `docs` needs doc_id and text; other columns are ignored. Returns one row per input
    row: doc_id, fingerprint (long) and component_id, the smallest doc_id that links of at
    most `distance` differing bits reach, the row's own included. Rows without a doc_id
    take part in links; a group of only such rows has a null component_id.
    """
    marked, groups = _grouped_fingerprints(docs, shingle_words, distance)
    return marked.join(groups.select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_rows(docs: DataFrame, *, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Keep one row of every group of near duplicates, all columns unchanged.

    It is the one with the smallest doc_id, and of those with the least text; rows without
    a doc_id come last. Rows of different groups stay even if they share a doc_id.
    """

    @F.pandas_udf(LongType())
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(text.encode(), shingle_words) for text in texts], np.uint64).view(np.int64))

    # Otherwise the join would compute all fingerprints a second time, in workers of their own, to look for nulls.
    fingerprint = fingerprint.asNondeterministic()
    _, groups = _grouped_fingerprints(docs, shingle_words, distance)
    rows = docs.select(F.struct(*docs.columns).alias("row"), fingerprint(F.coalesce("text", F.lit(""))).alias("fingerprint"))
    # Each task drops all but its own first row of a group before rows are exchanged.
    order = Window.partitionBy("component").orderBy(F.asc_nulls_last("row.doc_id"), "row.text")
    placed = rows.join(groups.select("fingerprint", "component"), "fingerprint").withColumn("place", F.row_number().over(order))
    return placed.where("place = 1").select("row.*")


def _grouped_fingerprints(docs: DataFrame, shingle_words: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """fingerprints() of the documents, and of each distinct one its component and that one's smallest doc_id."""
    marked = fingerprints(docs, shingle_words)
    spark = docs.sparkSession
    path = fresh_output_dir(spark, "fingerprints")
    marked.write.parquet(path)  # texts are read and hashed once; later steps need only the numbers
    marked = spark.read.parquet(path)
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    count = firsts.count()
    levels = min(24, 2 + math.ceil(math.log2(max(1, count / NODE_FINGERPRINTS))))
    groups = connected_components(trie_links(firsts.select("fingerprint"), distance, levels))
    named = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return marked, named.join(smallest, "component")
