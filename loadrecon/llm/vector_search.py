"""Exact search for the largest inner products, with vectors in buckets of equal length.

Vectors are sorted by length and cut into buckets, the longest first. A query's best
scores so far and a bucket's greatest length give a local threshold: the least cosine with
which a vector of that bucket could still enter the result. Where it is above 1, no vector
of the bucket can, and the query never travels there. Where it is high, candidates must
also be near the query in its largest coordinates (coordinate pruning); where it is low,
only the shorter vectors of the bucket are left out (length pruning). What remains is
verified by its true product.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from loadrecon.llm.batches import lists_of, whole_groups
from loadrecon.session import ensure_checkpoint_dir, fresh_output_dir

#: Vectors of a bucket, and the number of buckets from which on they grow instead.
BUCKET_ROWS, MOST_BUCKETS = 4096, 10_000
#: The coordinates that coordinate pruning looks at.
FOCUS = 4
#: What every score reaches.
NO_SCORE = -(1 << 63)
#: From this local cosine threshold on, coordinates prune better than lengths.
STEEP = 0.6


def whole_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """id, vector (array of long: floor(scale * x)) and its squared length, a double.

    Vectors that are null, empty or hold a null or non-finite component are left out, and so
    are those without an id.
    """
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    whole = table.where(F.col(id_column).isNotNull() & usable & (F.size(vector_column) > 0)).select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
    return whole.withColumn("length", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one width as rows of whole numbers."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


class Bucket:
    """Vectors of similar length, the longest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        doubles = vectors.astype(np.float64)
        lengths = np.sqrt((doubles**2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.whole, self.vectors, self.lengths = ids[order], vectors[order], doubles[order], lengths[order]
        self.units = self.vectors / np.maximum(self.lengths, 1e-12)[:, None]

    def products(self, places: np.ndarray | slice, query: np.ndarray) -> np.ndarray:
        """Exact inner products with a query: by doubles while they are exact, else by whole numbers."""
        asked = query.astype(np.float64)
        largest = math.sqrt(asked @ asked) * self.lengths[0]
        if largest < 2.0**53:
            return (self.vectors[places] @ asked).astype(np.int64)
        if largest >= 2.0**63 and (np.abs(self.vectors[places] @ asked) >= 2.0**63 * (1 - 1e-9)).any():
            raise OverflowError("an inner product exceeds 64 bits; choose a smaller scale")
        return self.whole[places] @ query  # sums that leave 64 bits on the way come back into them

    def candidates(self, query: np.ndarray, least: float) -> np.ndarray | slice:
        """Places of the vectors that could reach the score `least`."""
        query = query.astype(np.float64)
        length = math.sqrt(query @ query)
        if least <= 0 or not length:
            return slice(None)
        # Lengths fall, so those that can still reach the score are in front.
        count = int(np.searchsorted(-self.lengths, -(least / length) * (1 - 1e-9), side="right"))
        cosine = least / (length * self.lengths[0]) if self.lengths[0] else 2.0
        if cosine < STEEP or not count:
            return slice(count)
        # Two unit vectors with this cosine differ by no more than this in any coordinates.
        focus = np.argsort(-np.abs(query))[:FOCUS]
        gap = ((self.units[:count, focus] - query[focus] / length) ** 2).sum(axis=1)
        needed = np.minimum(1.0, least / (length * np.maximum(self.lengths[:count], 1e-12)))
        return np.flatnonzero(gap <= 2 - 2 * needed + 1e-9)

    def search(self, query_id: int, query: np.ndarray, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the bucket's best vectors for a query, none below `least`."""
        places = self.candidates(query, least)
        ids, scores = self.ids[places], self.products(places, query)
        keep = (ids != query_id) & (scores >= least)
        ids, scores = ids[keep], scores[keep]
        best = _best(scores, ids, k)
        return ids[best], scores[best]


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Best ids and scores for every query in each bucket it is sent to.

    `queries` has bucket, id, vector and least, the score that a result must reach. In each
    bucket the vectors come first; then the queries pass one batch at a time.
    """
    sent = queries.select("bucket", F.lit(True).alias("asks"), "id", "vector", "least").unionByName(
        vectors.select("bucket", F.lit(False).alias("asks"), "id", "vector", F.lit(None).cast("long").alias("least")))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, bucket = None, [], None
        for batch in batches:
            run = pc.add(pc.multiply(batch.column("bucket"), 2), batch.column("asks").cast(pa.int64()))
            for part in whole_groups([batch.append_column("run", run)], "run"):
                own = part.column("bucket")[0].as_py()
                if not part.column("asks")[0].as_py():
                    held = [*held, part] if own == number else [part]
                    number, bucket = own, None
                    continue
                if bucket is None:
                    vectors = pa.concat_batches(held)
                    bucket = Bucket(vectors.column("id").to_numpy(), _matrix(vectors.column("vector")))
                asked = zip(part.column("id").to_numpy(), _matrix(part.column("vector")), part.column("least").to_numpy())
                found = [bucket.search(*one, k) for one in asked]
                sizes = np.array([len(ids) for ids, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), lists_of(np.concatenate([ids for ids, _ in found]), sizes, pa.int64()),
                     lists_of(np.concatenate([scores for _, scores in found]), sizes, pa.int64())], ["query_id", "ids", "scores"])

    return sent.repartition("bucket").sortWithinPartitions("bucket", "asks").mapInArrow(search, "query_id long, ids array<long>, scores array<long>")


def top_products(table: DataFrame, is_query: Column, k: int, *, id_column: str = "id", vector_column: str = "vector", scale: int = 1024) -> DataFrame:
    """The k vectors with the highest inner product for every query, exactly.

    Components are turned into floor(scale * x) first, so scores are whole numbers. Queries
    are the rows where `is_query` holds; candidates are all rows but those with the query's
    own id, and only vectors as wide as the query, since others have no product with it.
    whole_vectors() says which rows take no part. A score beyond 64 bits ends the job.

    Returns query_id, rank (from 1), id and score, ties in order of id; fewer than k rows
    for a query if there are fewer candidates.
    """
    ensure_checkpoint_dir(table.sparkSession)
    marked = whole_vectors(table, id_column, vector_column, scale)
    queries = table.where(is_query).select(F.col(id_column).cast("long").alias("id")).distinct()
    sizes = marked.groupBy(F.size("vector").alias("width")).count().orderBy("width").collect()
    found = [_top_products_of_width(marked.where(F.size("vector") == width), count, queries, k) for width, count in sizes]
    return reduce(DataFrame.union, found) if found else table.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")


def _top_products_of_width(marked: DataFrame, count: int, asked: DataFrame, k: int) -> DataFrame:
    """top_products() among `count` vectors of one width; `asked` holds the ids of the queries."""
    spark = marked.sparkSession
    buckets = min(MOST_BUCKETS, max(1, math.ceil(count / BUCKET_ROWS)))
    path = fresh_output_dir(spark, "vectors")
    marked.repartitionByRange(buckets, F.desc("length"), "id").withColumn("bucket", F.spark_partition_id().cast("long")).write.parquet(path)
    vectors = spark.read.parquet(path)
    # One number for each bucket: the greatest length in it. It falls from bucket to bucket.
    tops = vectors.groupBy("bucket").agg(F.max("length").alias("top")).orderBy("bucket").toArrow()
    numbers, longest = tops.column("bucket").to_numpy(), np.sqrt(tops.column("top").to_numpy())
    queries = vectors.join(asked, "id", "left_semi").select("id", "vector", "length").distinct()

    @F.pandas_udf(ArrayType(LongType()))
    def first_bucket(own: pd.Series) -> pd.Series:
        """One of the buckets with the longest vectors, so that queries spread over tasks."""
        front = numbers[: max(1, len(numbers) // 10)]
        return own.map(lambda query: [int(front[query % len(front)])])

    @F.pandas_udf(ArrayType(LongType()))
    def buckets_in_reach(length: pd.Series, least: pd.Series) -> pd.Series:
        """The buckets in which the least local cosine is not above 1."""
        needed = np.where(least > 0, least / np.sqrt(np.maximum(length, 1)), 0) * (1 - 1e-9)
        return pd.Series([numbers[:n].tolist() for n in np.searchsorted(-longest, -needed, side="right")])

    start = queries.withColumns({"bucket": F.explode(first_bucket("id")), "least": F.lit(NO_SCORE).cast("long")})
    reached = _search(start, vectors, k).select(
        F.col("query_id").alias("id"), F.when(F.size("scores") >= k, F.element_at("scores", -1)).otherwise(F.lit(NO_SCORE)).cast("long").alias("least"))
    reached = queries.join(reached.groupBy("id").agg(F.max("least").alias("least")), "id").checkpoint()
    found = _search(reached.withColumn("bucket", F.explode(buckets_in_reach("length", "least"))), vectors, k)
    each = found.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("hit")).select("query_id", F.col("hit.ids").alias("id"), F.col("hit.scores").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
