"""Score texts with an n-gram language model smoothed by deleted interpolation.

The probability of a token mixes maximum-likelihood estimates: its share among what
followed its context, and its share among all tokens. How much the context counts for
depends on how often it was seen, so contexts are put into buckets by frequency and every
bucket has a weight of its own, learned by expectation-maximisation. For that, each
training token is scored with counts from which its own document's are deleted, as if the
document had been held out.

Documents are dealt into groups by a hash. A group asks for the counts of its distinct
n-grams, one question each, and every n-gram's count is added up where the questions of all
groups for it meet. So a word that is everywhere is one
question for each group, however often it occurs. Questions travel as sorted hashes, and the
answers are read in the same order, so they need not name their n-grams.

No group writes to more than FAN_OUT parts of the hash range. Where the corpus needs more
parts, bundles of groups merge their questions for a part and split it further, so rows
grow in proportion to the corpus; the answers come back the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadrecon.llm.batches import give_back, texts_of, whole_groups
from loadrecon.session import fresh_output_dir

#: Text of one group of documents, about.
GROUP_BYTES = 2 << 20
#: Text whose n-grams one part of the hash range counts, about.
PART_BYTES = 8 << 20
#: Parts that a group, or a bundle of groups, splits its questions into at most: some hundred
#: n-grams still share a row. More parts need another level, which stores the questions.
FAN_OUT = 1024
#: Contexts seen up to 2^b times share bucket b; all more frequent ones share the last.
FREQUENCY_BUCKETS = 24
#: Steps a decade in which the ratios of two estimates are counted for the weights.
STEPS, REACH = 50, 12

END = b""  # no word is empty
_LOWER = bytes(range(256)).lower()  # lower-cases A to Z only
_codes: dict[bytes, int] = {}


@dataclass
class Tokens:
    """Tokens of some texts: text number, and places of word, context and pair in `keys`."""

    doc: np.ndarray
    keys: np.ndarray
    word: np.ndarray
    context: np.ndarray
    pair: np.ndarray


def _code(word: bytes) -> int:
    code = _codes.get(word)
    if code is None:
        if len(_codes) > 300_000:
            _codes.clear()
        code = _codes[word] = xxhash.xxh3_64_intdigest(word)
    return code


def tokenize(texts: list[str]) -> Tokens:
    """Words in lower case (A to Z) and one end for each text, with the token before each.

    The first token of a text follows an end. Keys are sorted 64-bit hashes, odd for words
    and even for pairs.
    """
    codes, sizes = [_code(END)], []
    for text in texts:
        words = text.encode().translate(_LOWER).split()
        words.append(END)
        codes += map(_code, words)
        sizes.append(len(words))
    hashes = np.array(codes, np.uint64)
    before, hashes = hashes[:-1], hashes[1:]
    pairs = (before * np.uint64(0x9E3779B97F4A7C15) ^ before >> np.uint64(29)) + hashes
    pairs = (pairs ^ pairs >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    pairs ^= pairs >> np.uint64(32)
    one, end = np.uint64(1), np.array([_code(END)], np.uint64)
    keys, places = np.unique(np.concatenate([end | one, hashes | one, pairs & ~one]), return_inverse=True)
    word = places[: len(hashes) + 1]
    return Tokens(np.repeat(np.arange(len(texts)), sizes), keys, word[1:], word[:-1], places[len(hashes) + 1 :])


def squeeze(numbers: np.ndarray) -> bytes:
    """Pack whole numbers byte by byte of their digits, which keeps small ones short."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T).tobytes(), 1)


def expand(packed: bytes, kind: type) -> np.ndarray:
    """The numbers that squeeze() packed."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def estimates(word: np.ndarray, context: np.ndarray, pair: np.ndarray, tokens: int | np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimates without and with context, and the context's bucket, from counts.

    Words get one count more, so that an unknown one still has a probability.
    """
    alone = (word + 1) / (tokens + vocabulary + 1)
    after = np.where(context > 0, pair / np.maximum(context, 1), 0.0)
    bucket = np.minimum(np.ceil(np.log2(np.maximum(context, 1))), FREQUENCY_BUCKETS - 1).astype(np.int64)
    return alone, after, np.where(context > 0, bucket, -1)


def learn_weights(ratios: np.ndarray, steps: int = 200) -> np.ndarray:
    """Mixture weights by expectation-maximisation.

    ratios[b, r] counts held-out tokens of context bucket b whose estimate with context is
    r's ratio times the one without; column 0 stands for the ratio 0. Only this ratio
    matters to the weight.
    """
    values = np.append(0.0, 10 ** ((np.arange(1, ratios.shape[1]) - STEPS * REACH) / STEPS))
    totals = ratios.sum(axis=1)
    weights = np.full(len(ratios), 0.5)
    for _ in range(steps):
        share = weights[:, None] * values / (weights[:, None] * values + 1 - weights[:, None])
        weights = np.clip(np.where(totals > 0, (ratios * share).sum(axis=1) / np.maximum(totals, 1), weights), 1e-6, 1 - 1e-6)
    return weights


ASKED_SCHEMA = "grp long, part long, keys binary, counts binary"
COUNTS_SCHEMA = "grp long, part long, counts binary, tokens long, words long"


def _questions(grp: int, keys: np.ndarray, counts: np.ndarray, part: int, parts: int, fan_out: int) -> pa.RecordBatch:
    """Split the sorted keys of one of `parts` equal hash ranges into the ranges below it."""
    below = range(part * fan_out, (part + 1) * fan_out)
    cuts = np.searchsorted(keys, np.array([(i << 64) // (parts * fan_out) for i in below[1:]], np.uint64))
    rows = [(i, own, amounts) for i, own, amounts in zip(below, np.split(keys, cuts), np.split(counts, cuts)) if len(own)]
    return pa.RecordBatch.from_arrays(
        [pa.array([grp] * len(rows), pa.int64()), pa.array([i for i, _, _ in rows], pa.int64()),
         pa.array([squeeze(np.diff(own, prepend=np.uint64(0))) for _, own, _ in rows], pa.binary()),
         pa.array([squeeze(amounts) for _, _, amounts in rows], pa.binary())], ["grp", "part", "keys", "counts"])


def _merge(asked: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct keys of some questions, sorted, and the places of each question's keys in them."""
    rows = [np.cumsum(expand(packed, np.uint64), dtype=np.uint64) for packed in asked.column("keys").to_pylist()]
    keys, places = np.unique(np.concatenate(rows), return_inverse=True)
    return keys, np.split(places, np.cumsum([len(row) for row in rows])[:-1])


def _totals(asked: pa.RecordBatch, places: list[np.ndarray], size: int) -> np.ndarray:
    """What the questions count, added up by key."""
    totals = np.zeros(size, np.uint64)
    for packed, at in zip(asked.column("counts").to_pylist(), places):
        totals[at] += expand(packed, np.uint64)  # no key occurs twice in one question
    return totals


def _answers(asked: pa.RecordBatch, places: list[np.ndarray], totals: np.ndarray, tokens: int, words: int) -> pa.RecordBatch:
    """The totals of each question's keys, in their order; tokens and words stand on one row."""
    once = [0] * (asked.num_rows - 1)
    return pa.RecordBatch.from_arrays(
        [asked.column("grp"), asked.column("part"), pa.array([squeeze(totals[at]) for at in places], pa.binary()),
         pa.array([tokens, *once], pa.int64()), pa.array([words, *once], pa.int64())], ["grp", "part", "counts", "tokens", "words"])


def ask_counts(docs: DataFrame, fan_out: int) -> DataFrame:
    """Have every group ask for the counts of its n-grams.

    `docs` has grp, text and learned (whether to count the text). Returns a row for each
    group and part of the hash range: grp, part, keys and the group's own counts (packed).
    """

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in whole_groups(batches, "grp"):
            tokens = tokenize(texts_of(own))
            learned = own.column("learned").to_numpy(zero_copy_only=False).astype(bool)[tokens.doc]
            counts = sum(np.bincount(at[learned], minlength=len(tokens.keys)) for at in (tokens.word, tokens.pair)).astype(np.uint64)
            yield _questions(own.column("grp")[0].as_py(), tokens.keys, counts, 0, 1, fan_out)
            give_back()

    return docs.select("grp", "text", "learned").repartition("grp").sortWithinPartitions("grp").mapInArrow(ask, ASKED_SCHEMA)


def count_ngrams(asked: DataFrame, groups: int, fan_out: int, levels: int) -> DataFrame:
    """Answer the questions of all groups: the training counts of their n-grams.

    `asked` has grp, part, keys and counts, for fan_out parts. With more than one level,
    bundles of groups split each part further, and fan_out ** levels parts are counted one by
    one. Returns a row for each question: grp, part, counts (packed, in order of the hashes),
    and the training tokens and distinct words, which add up to those of the corpus.
    """
    spark = asked.sparkSession

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, "part"):
            keys, places = _merge(part)
            totals = _totals(part, places, len(keys))
            words = totals[keys & np.uint64(1) == 1]
            yield _answers(part, places, totals, int(words.sum()), int((words > 0).sum()))

    def bundled(questions: DataFrame, bundles: int) -> DataFrame:
        return questions.withColumn("node", F.col("part") * bundles + F.pmod(F.xxhash64("grp"), F.lit(bundles)))

    def ask_below(bundles: int, parts: int) -> object:
        def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for node in whole_groups(batches, "node"):
                part, bundle = divmod(node.column("node")[0].as_py(), bundles)
                keys, places = _merge(node)
                yield _questions(bundle, keys, _totals(node, places, len(keys)), part, parts, fan_out)

        return ask

    def hand_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in whole_groups(batches, "node"):
            found = node.filter(pc.is_valid(node.column("below")))
            own = node.filter(pc.is_null(node.column("below")))
            totals = np.concatenate([expand(packed, np.uint64) for packed in found.column("counts").to_pylist()])
            yield _answers(own, _merge(own)[1], totals, pc.sum(found.column("tokens")).as_py(), pc.sum(found.column("words")).as_py())

    def stored(questions: DataFrame) -> DataFrame:
        path = fresh_output_dir(spark, "ngram_questions")
        questions.write.parquet(path)
        return spark.read.schema(ASKED_SCHEMA).parquet(path)

    steps = [(stored(asked) if levels > 1 else asked, groups)]
    for level in range(1, levels):
        bundles = max(1, math.ceil(groups / fan_out**level))
        nodes = bundled(steps[-1][0], bundles).repartition("node").sortWithinPartitions("node")
        steps.append((stored(nodes.mapInArrow(ask_below(bundles, fan_out**level), ASKED_SCHEMA)), bundles))
    counts = steps[-1][0].repartition("part").sortWithinPartitions("part").mapInArrow(answer, COUNTS_SCHEMA)
    for (questions, _), (_, bundles) in reversed(list(pairwise(steps))):
        found = counts.select(
            (F.floor(F.col("part") / fan_out) * bundles + F.col("grp")).alias("node"), F.col("part").alias("below"), "counts", "tokens", "words")
        rows = bundled(questions, bundles).select("node", "grp", "part", "keys").unionByName(found, allowMissingColumns=True)
        counts = rows.repartition("node").sortWithinPartitions("node", "below").mapInArrow(hand_back, COUNTS_SCHEMA)
    return counts


def _with_counts(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Bring each group's documents and counts together, the counts first and in order."""
    rows = docs.select("grp", "doc_id", "text", "learned").withColumns({"part": F.lit(None).cast("long"), "counts": F.lit(None).cast("binary")})
    return rows.unionByName(counts.select("grp", "part", "counts"), allowMissingColumns=True).repartition("grp").sortWithinPartitions(
        "grp", F.asc_nulls_last("part"))


def _read_group(group: pa.RecordBatch) -> tuple[pa.RecordBatch, Tokens, np.ndarray]:
    """A group's documents, their tokens, and the training count of every key."""
    answers = group.filter(pc.is_valid(group.column("part")))
    docs = group.filter(pc.is_null(group.column("part")))
    counts = [expand(packed, np.uint64) for packed in answers.column("counts").to_pylist()]
    return docs, tokenize(texts_of(docs)), np.concatenate(counts).astype(np.int64)


def _ratios(docs: DataFrame, counts: DataFrame, tokens: int, vocabulary: int) -> np.ndarray:
    """How often each ratio of the two estimates occurs in each context bucket."""
    width = 2 * STEPS * REACH + 1

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FREQUENCY_BUCKETS * width, np.int64)
        for group in whole_groups(batches, "grp"):
            own, read, total = _read_group(group)
            learned = own.column("learned").to_numpy(zero_copy_only=False).astype(bool)[read.doc]

            def left(at: np.ndarray) -> np.ndarray:
                """Counts without those of the token's own document."""
                _, places, amounts = np.unique(read.doc * len(read.keys) + at, return_inverse=True, return_counts=True)
                return (total[at] - amounts[places])[learned]

            size = np.bincount(read.doc)[read.doc][learned]
            alone, after, bucket = estimates(left(read.word), left(read.context), left(read.pair), tokens - size, vocabulary)
            seen = bucket >= 0
            ratio = after[seen] / alone[seen]
            step = np.where(ratio > 0, np.clip(np.round(np.log10(np.maximum(ratio, 1e-300)) * STEPS) + STEPS * REACH, 1, width - 1), 0).astype(np.int64)
            found += np.bincount(bucket[seen] * width + step, minlength=len(found))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(found[used])], ["place", "amount"])

    sums = _with_counts(docs, counts).mapInArrow(compare, "place long, amount long").groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    ratios = np.zeros(FREQUENCY_BUCKETS * width)
    ratios[sums.column("place").to_numpy()] = sums.column("amount").to_numpy()
    return ratios.reshape(FREQUENCY_BUCKETS, width)


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Train on the documents where `learned` holds and score all of them.

    `docs` needs doc_id and text; other columns serve only `learned`, in which null means
    false. A null text is empty and has the end as its only token. Counts and mixture
    weights come from all documents that are learned.

    Returns one row per input row: doc_id, learned, n_tokens, n_known (tokens whose word
    is in the training texts), train_tokens, base_score (log10 probability by single
    words) and score (log10 probability by the mixture).
    """
    spark = docs.sparkSession
    marked = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    size = marked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, levels = max(1, math.ceil(size / PART_BYTES)), 1
    while FAN_OUT**levels < parts:
        levels += 1
    fan_out = next(n for n in range(1, FAN_OUT + 1) if n**levels >= parts)
    groups = max(1, math.ceil(size / GROUP_BYTES))
    marked = marked.withColumn("grp", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))
    path = fresh_output_dir(spark, "ngram_counts")
    count_ngrams(ask_counts(marked, fan_out), groups, fan_out, levels).write.parquet(path)
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(path)
    tokens, vocabulary = (total or 0 for total in counts.agg(F.sum("tokens"), F.sum("words")).first())
    weights = learn_weights(_ratios(marked, counts, tokens, vocabulary))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "grp"):
            own, read, total = _read_group(group)
            alone, after, bucket = estimates(total[read.word], total[read.context], total[read.pair], tokens, vocabulary)
            weight = np.where(bucket >= 0, weights[bucket], 0.0)
            sums = [np.bincount(read.doc, values, own.num_rows) for values in (
                np.ones(len(read.doc)), total[read.word] > 0, np.log10(alone), np.log10(weight * after + (1 - weight) * alone))]
            yield pa.RecordBatch.from_arrays(
                [own.column("doc_id"), own.column("learned"), pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)),
                 pa.array(np.full(own.num_rows, tokens, np.int64)), pa.array(sums[2]), pa.array(sums[3])],
                ["doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return _with_counts(marked, counts).mapInArrow(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
