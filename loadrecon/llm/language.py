"""Language identification by sparse logistic regression on character n-grams.

Texts are described by TF-IDF weights of hashed character n-grams. A multinomial logistic
regression is trained on them one document at a time with follow-the-regularised-leader
(FTRL-proximal): an L1 penalty keeps most weights at zero and an L2 penalty keeps the rest
small. Its scores are then divided by one temperature, fitted on documents that the
training did not see, so that they can be read as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from loadrecon.llm.batches import lists_of, pieces, texts_of

FEATURES = 1 << 15
ORDERS = (1, 2, 3)
#: Characters whose n-grams are in memory at once, so that a text may have any length.
BLOCK = 1 << 18
UNKNOWN = "und"
#: Scales relative n-gram frequencies to the size at which the training steps are apt.
SCALE = 20.0


@dataclass
class Model:
    """languages, and a weight for every n-gram feature and language, IDF included."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed n-grams of all texts, as many as BLOCK characters have at a time.

    Yields the places of the texts that a block holds or continues, where each begins in the
    block, and the features (a row for each character, a column for each order). Letters are
    lower-cased; every text is framed by spaces, so that even an empty one has n-grams.
    """
    framed = [f"  {text.lower()}  " for text in texts]
    ends = np.cumsum(np.fromiter(map(len, framed), np.int64, len(framed)))
    points = np.frombuffer(("".join(framed) + "  ").encode("utf-32-le"), np.uint32)
    for start in range(0, len(points) - 2, BLOCK):
        block = points[start : start + BLOCK + 2]
        features = np.zeros((len(block) - 2, len(ORDERS)), np.int32)
        rolling = np.zeros(len(block) - 2, np.uint32)
        for place, order in enumerate(ORDERS):
            rolling = rolling * np.uint32(0x01000193) + block[order - 1 : order - 1 + len(rolling)]
            features[:, place] = ((rolling + np.uint32(order)) * np.uint32(0x9E3779B1)) >> np.uint32(33 - FEATURES.bit_length())
        own = np.arange(np.searchsorted(ends, start, side="right"), np.searchsorted(ends, start + len(features) - 1, side="right") + 1)
        yield own, np.maximum(np.append(0, ends)[own] - start, 0), features


def _document_counts(docs: DataFrame) -> np.ndarray:
    """In how many texts each feature occurs; the last entry counts the texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(FEATURES + 1, np.int64)
        for batch in pieces(batches, max_bytes=1 << 20):
            for start in range(0, batch.num_rows, 256):
                texts = texts_of(batch.slice(start, 256))
                present = np.zeros((len(texts), FEATURES), bool)
                for own, begins, features in ngrams(texts):
                    present[np.repeat(own, np.diff(np.append(begins, len(features))))[:, None], features] = True
                totals[:-1] += present.sum(axis=0)
                totals[-1] += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(totals)], ["feature", "texts"])

    sums = docs.select("text").mapInArrow(count, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(FEATURES + 1, np.int64)
    counts[sums.column("feature").to_numpy()] = sums.column("texts").to_numpy()
    return counts


def _sample(docs: DataFrame, per_language: int) -> list[Row]:
    """Features of at most per_language texts of each language, chosen by a hash."""
    sizes = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    # The hash thins out each language first, so that only a few rows are ranked.
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 1.3 * per_language / n))])
    keyed = docs.select("lang", "text", F.xxhash64("doc_id", "text").alias("key"))
    thinned = keyed.where(F.pmod("key", F.lit(1 << 30)) < F.element_at(shares, F.col("lang")) * (1 << 30))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = (batch.slice(start, 64) for batch in pieces(batches, max_bytes=1 << 20) for start in range(0, batch.num_rows, 64))
        for batch in small:
            counts = [sum(np.bincount(features.ravel(), minlength=FEATURES) for *_, features in ngrams([text])) for text in texts_of(batch)]
            found = [np.flatnonzero(own) for own in counts]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            amounts = np.concatenate([own[ids] for own, ids in zip(counts, found)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("key"), lists_of(np.concatenate(found).astype(np.int32), sizes, pa.int32()),
                 lists_of(amounts.astype(np.int32), sizes, pa.int32())], ["lang", "key", "ids", "counts"])

    described = thinned.mapInArrow(describe, "lang string, key long, ids array<int>, counts array<int>")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    taken = described.withColumn("rank", rank).where(F.col("rank") <= per_language).collect()
    return sorted(taken, key=lambda row: (row["key"], row["lang"]))


def _softmax(scores: np.ndarray) -> np.ndarray:
    shifted = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, *, epochs: int = 4, alpha: float = 0.5,
             beta: float = 1.0, l1: float = 0.05, l2: float = 0.01) -> np.ndarray:
    """Weights (feature x class) of a multinomial logistic regression, trained by FTRL-proximal.

    Every row holds a document's feature numbers, their values and its class; the last
    feature is the bias and has no penalty by L1.
    """
    z, n = np.zeros((2, FEATURES + 1, classes))
    penalty = np.full((FEATURES + 1, 1), l1)
    penalty[-1] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for ids, values, label in rows:
            own = weights(ids)
            error = _softmax(values @ own)
            error[label] -= 1
            gradient = values[:, None] * error
            step = (np.sqrt(n[ids] + gradient**2) - np.sqrt(n[ids])) / alpha
            z[ids] += gradient - step * own
            n[ids] += gradient**2
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes the scores' probabilities fit the labels best.

    As if one document more had each other language, a small share of every label counts
    for the other languages; without it, languages that are easy to tell apart would draw
    the temperature to zero.
    """
    share = 1 / (len(labels) + 2)
    candidates = np.geomspace(0.05, 20, 121)

    def loss(temperature: float) -> float:
        chances = np.log(_softmax(scores / temperature) + 1e-300)
        return -((1 - share) * chances[np.arange(len(labels)), labels] + share * chances.mean(axis=1)).mean()

    return float(min(candidates, key=loss))


def train(docs: DataFrame, *, per_language: int = 600) -> Model:
    """Learn the languages of labelled documents.

    `docs` needs doc_id, text and lang; rows with a null text or lang are left out. Document
    frequencies count all of them. The regression is fitted on the driver from at most
    `per_language` documents of each language, of which every fifth is kept back for the
    temperature. Without any labelled document the model knows no language.
    """
    labelled = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    counts = _document_counts(labelled)
    if not counts[-1]:
        return Model([], np.zeros((FEATURES, 0), np.float32), np.zeros(0), 1.0)
    idf = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1
    sample = _sample(labelled, per_language)
    languages = sorted({row["lang"] for row in sample})
    rows = []
    for row in sample:
        ids, amounts = np.array(row["ids"]), np.array(row["counts"], float)
        values = SCALE * amounts / amounts.sum() * idf[ids]
        rows.append((np.append(ids, FEATURES), np.append(values, 1.0), languages.index(row["lang"])))
    kept_back = rows[::5] if len(rows) >= 5 * len(languages) else rows
    weights = fit_ftrl([row for i, row in enumerate(rows) if i % 5 or kept_back is rows], len(languages))
    scores = np.array([values @ weights[ids] for ids, values, _ in kept_back])
    temperature = fit_temperature(scores, np.array([label for *_, label in kept_back]))
    return Model(languages, (SCALE * idf[:, None] * weights[:-1]).astype(np.float32), weights[-1], temperature)


def has_letter(text: str) -> bool:
    """Whether a language can be told at all."""
    return any(map(str.isalpha, text))


@F.pandas_udf(BooleanType())
def lettered(texts: pd.Series) -> pd.Series:
    """Column function: has_letter() of every text; the texts must not be null."""
    return texts.map(has_letter).astype(bool)


def predict(model: Model, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The most probable language of each text and its probability; und with 0 without a letter."""
    if not model.languages or not texts:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    lengths = np.array([len(text.lower()) + 4 for text in texts])
    sums = np.zeros((len(texts), len(model.languages)))
    for own, begins, features in ngrams(texts):
        per_character = sum(model.weights[features[:, place]] for place in range(len(ORDERS)))
        sums[own] += np.add.reduceat(per_character, begins, axis=0, dtype=np.float64)
    chances = _softmax((sums / (lengths[:, None] * len(ORDERS)) + model.bias) / model.temperature)
    known = np.array([has_letter(text) for text in texts])
    best = chances.argmax(axis=1)
    return [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, known)], np.where(known, chances.max(axis=1), 0.0)


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Add lang_pred and lang_score to every row, all other columns unchanged.

    `docs` needs text; columns of the two new names are replaced. lang_pred is a language
    of the model and lang_score its probability, or `und` and 0 if the text is null or
    has no letter.
    """
    docs = docs.drop("lang_pred", "lang_score")

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max_bytes=1 << 20):
            languages, scores = predict(model, texts_of(batch))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "lang_score"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(identify, f"{fields}, lang_pred string, lang_score double")
