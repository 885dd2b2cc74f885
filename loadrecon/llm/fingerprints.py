"""Document fingerprints from closed syncmers.

A stretch of K characters is a closed syncmer if the least of the S-character substrings
inside it is its first or its last one. Whether a stretch is chosen depends on nothing
around it, so an edit disturbs only the stretches that it touches, and two texts that share
a passage choose the same anchors in it. A fingerprint lists a text's anchors in order, each
with its distance from the one before; likeness matches anchors that follow in one order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loadrecon.llm.batches import pieces

#: Powers of two, the same for texts of every length: anchors of different K never match, and
#: longer ones would hardly fit into short texts.
K, S = 16, 4
#: Hexadecimal digits of an anchor: eight of its hash, two of its distance.
ANCHOR_DIGITS = 10


def _hashes(points: np.ndarray, width: int) -> np.ndarray:
    """A well-mixed hash of the `width` characters (a power of two) from each place on."""
    rolling, factor, step = points.astype(np.uint64), 0x9E3779B97F4A7C15, 1
    while step < width:
        rolling = rolling[:-step] * np.uint64(factor) + rolling[step:]
        factor, step = factor * factor % 2**64, 2 * step
    rolling = (rolling ^ rolling >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return rolling ^ rolling >> np.uint64(32)


def closed_syncmers(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and 32-bit hashes of the closed syncmers in a text's code points."""
    if len(points) < K:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inner = _hashes(points, S)
    span = K - S + 1  # inner substrings of one stretch
    least, width = inner, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[: width - span], least[span - width :])
    count = len(points) - K + 1
    places = np.flatnonzero((inner[:count] == least) | (inner[span - 1 :] == least))
    return places, _hashes(points, K)[places] >> np.uint64(32)


def fingerprint_of(text: str) -> str:
    """A text's anchors in order, as hexadecimal digits.

    A text shorter than an anchor is one anchor of its own; an empty one has none.
    """
    places, hashes = closed_syncmers(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    if not len(places):
        return hashlib.sha256(text.encode()).hexdigest()[:8] + "00" if text else ""
    packed = np.zeros((len(places), 5), np.uint8)
    packed[:, :4] = hashes.astype(">u4").view(np.uint8).reshape(-1, 4)
    packed[1:, 4] = np.minimum(np.diff(places), 255)
    return packed.tobytes().hex()


def likeness(left: str, right: str) -> float:
    """Share of anchors that two fingerprints have in common in the same order, from 0 to 1.

    Two empty fingerprints are alike (1).
    """
    if left == right:
        return 1.0
    if not left or not right:
        return 0.0
    a, b = ([text[i : i + 8] for i in range(0, len(text), ANCHOR_DIGITS)] for text in (left, right))
    places: dict[str, list[int]] = {}
    for i in reversed(range(len(b))):
        places.setdefault(b[i], []).append(i)
    # Each anchor takes the next unused place of its like; the longest rising row of
    # places is what both texts hold in the same order.
    rising: list[int] = []
    for anchor in a:
        if free := places.get(anchor):
            place = free.pop()
            if not rising or place > rising[-1]:
                rising.append(place)
            else:
                rising[bisect_left(rising, place)] = place
    return 2 * len(rising) / (len(a) + len(b))


def fingerprint_columns(table: DataFrame, *columns: str, **pairs: tuple[str, str]) -> DataFrame:
    """Replace columns of texts by their fingerprints; a null text counts as empty.

    Every one of `pairs` adds a column of its name with the likeness of two of the columns,
    while their fingerprints are at hand.
    """

    def fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, columns[0], 1 << 20):
            own = dict(zip(batch.schema.names, batch.columns))
            for name in columns:
                own[name] = pa.array([fingerprint_of(text.as_py() or "") for text in own[name]], pa.string())
            for name, (left, right) in pairs.items():
                own[name] = pa.array([likeness(a.as_py(), b.as_py()) for a, b in zip(own[left], own[right])], pa.float64())
            yield pa.RecordBatch.from_arrays(list(own.values()), list(own))

    fields = [*table.dtypes, *((name, "double") for name in pairs)]
    return table.mapInArrow(fingerprint, ", ".join(f"`{name}` {kind}" for name, kind in fields))


@F.pandas_udf(DoubleType())
def fingerprint_likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Column function: likeness of two columns of fingerprints, null where either is."""
    return pd.Series([None if a is None or b is None else likeness(a, b) for a, b in zip(left, right)], dtype=float)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every row of `docs`; other columns are ignored."""
    return fingerprint_columns(docs.select("doc_id", F.col("text").alias("fingerprint")), "fingerprint")
