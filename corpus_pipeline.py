"""From raw documents to training sequences, stage by stage.

Every stage takes what the one before it kept. All stages but the last return the columns
of the documents table; further columns, whatever their names, pass through unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadrecon.llm import language, packing, simhash, substring_dedup
from loadrecon.session import fresh_output_dir
from loadrecon.sources.tables import read_table


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns, and all others in one, where they clash with no operator's results."""
    return docs.select(*used, F.struct(*(name for name in docs.columns if name not in used), F.lit(True).alias("_")).alias("_others"))


def _brought_back(found: DataFrame, columns: list[str], *used: str) -> DataFrame:
    return found.select(*(F.col(name) if name in used else F.col("_others")[name].alias(name) for name in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told; name the language where it is missing.

    The model learns from the documents that have one. If none has, every document with a
    letter stays as it is.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(language.lettered(F.coalesce("text", F.lit(""))))
    told = language.identify_languages(_set_aside(docs, "text", "lang"), model).where(F.col("lang_pred") != language.UNKNOWN)
    return _brought_back(told.withColumn("lang", F.coalesce("lang", "lang_pred")), docs.columns, "text", "lang")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: the smallest doc_id, then the least text."""
    return simhash.keep_first_rows(docs, shingle_words=3, distance=2)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop passages of 13 words and more that an earlier document holds, and what that empties."""
    left = substring_dedup.remove_repeated_passages(_set_aside(docs, "doc_id", "text"), window=13).where("n_removed = 0 or n_removed < n_words")
    return _brought_back(left.withColumn("n_chars", F.char_length("text").cast("long")), docs.columns, "doc_id", "text", "n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences of at most 4,096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_output_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
