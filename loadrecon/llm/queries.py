"""Jobs over the corpus tables: each takes (spark, tables_dir) and returns a DataFrame.

The jobs give digests and counts of what the operators return, so that results can be
compared without storing the texts again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadrecon.llm import bpe, language, language_model, packing, simhash, substring_dedup, token_counts, url_filter, vector_search
from loadrecon.sources.tables import read_table

#: Host, path prefix and verdict: what this corpus takes from the web.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _tokenizer(name: str) -> str:
    """A public tokenizer's vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of their decoding."""
    vocabulary = _tokenizer("byte_bpe_50k.json")
    encoded = bpe.encode_texts(read_table(spark, tables_dir, "documents"), vocabulary)
    return bpe.decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def counted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into sequences of power-of-two length, at most 4,096 tokens."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it is in."""
    grouped = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, distance=2)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, url_filter.RULES_SCHEMA)
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that a quarter of them never taught."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = language.train(docs.where("not held_out"))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 13-word passages of earlier ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "), F.lit(" "))
    return substring_dedup.remove_repeated_passages(docs, window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document, by a model that a seventh of them never taught."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_texts(read_table(spark, tables_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth embedding."""
    found = vector_search.top_products(
        read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10, id_column="vec_id", vector_column="embedding", scale=1024)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
