"""Token counts of whole texts; long texts are counted in overlapping chunks by many tasks.

Each chunk of a long text runs on into the next one. Both encode the overlap, and their
tokens are spliced at a boundary that both have there and that is stable: the tokenizer
separates at it whatever stands around. Boundaries close to a chunk's end don't count, as
a special token may be cut there. Where an overlap holds no such boundary, as inside a run
of letters without a gap, the text is counted again with wider overlaps, until one chunk
holds it whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadrecon.llm.batches import pieces, texts_of
from loadrecon.llm.bpe import STABLE, ByteCoder, coder_of
from loadrecon.session import ensure_checkpoint_dir

#: By how much the overlap grows when chunks don't align.
WIDER = 16


def overlapping(text: str, chunk_chars: int, overlap_chars: int) -> Iterator[str]:
    """Chunks that start every chunk_chars characters and run overlap_chars into the next."""
    start = 0
    while start + chunk_chars + overlap_chars < len(text):
        yield text[start : start + chunk_chars + overlap_chars]
        start += chunk_chars
    yield text[start:]


def stable_boundaries(coder: ByteCoder, ids: np.ndarray, before: str, overlap: str) -> list[tuple[int, int]]:
    """The stable token boundaries within an overlap: bytes into the overlap, tokens before it.

    `ids` are the tokens from the chunk's start; `before` is what the chunk holds before
    the overlap.
    """
    ends = np.cumsum(coder.token_bytes[ids])
    start, stop = len(before.encode()), len(before.encode()) + len(overlap.encode())
    found = []
    for gap in STABLE.finditer(overlap):
        at = start + len(overlap[: gap.start()].encode())
        if start + coder.longest_special <= at <= stop - coder.longest_special:
            tokens = int(np.searchsorted(ends, at))
            if tokens < len(ends) and ends[tokens] == at:
                found.append((at - start, tokens + 1))
    return found


def _spliced(texts: DataFrame, tokenizer_file: str, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """text_key and n_tokens of every text; null where two chunks share no stable boundary."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text").to_pylist()):
                for i, chunk in enumerate(overlapping(text, chunk_chars, overlap_chars)):
                    yield pa.RecordBatch.from_pydict({"text_key": [key], "chunk": pa.array([i], pa.int32()), "text": [chunk]})

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(tokenizer_file)
        kind = pa.map_(pa.int64(), pa.int64())
        for batch in pieces(batches):
            rows: dict[str, list] = {"tokens": [], "head": [], "tail": []}
            for text in batch.column("text").to_pylist():
                ids = np.frombuffer(coder.ids_of(text.encode()), "<i4")
                rows["tokens"].append(len(ids))
                rows["head"].append(stable_boundaries(coder, ids, "", text[:overlap_chars]))
                rows["tail"].append(stable_boundaries(coder, ids, text[:-overlap_chars], text[-overlap_chars:]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), batch.column("chunk"), pa.array(rows["tokens"], pa.int64()),
                 pa.array(rows["head"], kind), pa.array(rows["tail"], kind)], ["text_key", "chunk", "tokens", "head", "tail"])

    chunks = texts.mapInArrow(cut, "text_key string, chunk int, text string").repartition("text_key", "chunk")
    encoded = chunks.mapInArrow(encode, "text_key string, chunk int, tokens long, head map<long,long>, tail map<long,long>")
    following = F.lead("head").over(Window.partitionBy("text_key").orderBy("chunk"))
    splice = F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys("next")))
    # A chunk counts up to its splice with the next; what that one has before the splice goes off.
    own = F.when(F.col("next").isNull(), F.col("tokens")).otherwise(F.col("tail")[splice] - F.col("next")[splice])
    counted = encoded.dropDuplicates(["text_key", "chunk"]).withColumn("next", following).withColumn("own", own)
    return counted.groupBy("text_key").agg(F.when(F.count("own") == F.count("*"), F.sum("own")).alias("n_tokens"))


def count_tokens(
    docs: DataFrame, tokenizer_file: str, *, long_chars: int = 200_000, chunk_chars: int = 50_000, overlap_chars: int = 500
) -> DataFrame:
    """Count the tokens of every text: doc_id, n_bytes (UTF-8) and n_tokens, one row per input row.

    Counts are those of the tokenizer of a byte-level vocabulary file, without begin, end
    or other added tokens; strings of its special tokens in a text are such tokens. Texts
    of more than long_chars characters are cut into overlapping chunks. A null or empty text
    has no bytes and no tokens. Rows that repeat a document or have no doc_id are counted
    like any other. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(tokenizer_file)
        for batch in pieces(batches):
            texts = [text.encode() for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array([coder.count(text) for text in texts], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select("doc_id", "text")
    is_long = F.coalesce(F.char_length("text") > long_chars, F.lit(False))
    short = texts.where(~is_long).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")

    long = texts.where(is_long).withColumn("text_key", F.sha2("text", 256))
    pending, counts = long.select("text_key", "text"), None
    while True:
        spliced = _spliced(pending, tokenizer_file, chunk_chars, overlap_chars).checkpoint()
        aligned = spliced.where("n_tokens is not null")
        counts = aligned if counts is None else counts.union(aligned)
        failed = spliced.where("n_tokens is null").select("text_key")
        if failed.isEmpty():
            break
        pending = pending.join(failed, "text_key", "left_semi")
        overlap_chars *= WIDER
        chunk_chars = max(chunk_chars, 2 * overlap_chars)
    sizes = long.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text_key")
    return short.union(sizes.join(counts, "text_key").select("doc_id", "n_bytes", "n_tokens"))
