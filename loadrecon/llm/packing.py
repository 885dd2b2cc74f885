"""Pack documents into training sequences by power-of-two decomposition.

The token count of a document, written in binary, says how to cut it: as many pieces of
the longest length as fit, then one piece for every remaining binary digit. Every piece
is a sequence of its own, so no sequence crosses documents and none needs padding. Sequences
of one length are gathered in a bucket and leave it together, so a training job that reads
them in order can fill its batches with sequences of one length.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadrecon.llm.batches import pieces, texts_of
from loadrecon.llm.bpe import printable_bytes

#: Words whose ids a task remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 300_000

#: Tokens that a bucket of sequences of one length holds, about.
BUCKET_TOKENS = 1 << 18

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts with a word-end BPE tokenizer, which never joins across white space.

    Such a tokenizer gives a text the ids of its words one after another, so each
    distinct word is encoded once. Words of plain letters, with or without closing
    punctuation, need no more than the merges; the tokenizer itself takes all others.
    """

    #: A line that is one plain word: letters, then punctuation, of which each part is merged on its own.
    PLAIN = re.compile(r"^([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?|]*)$", re.MULTILINE)
    WORD_END = b" "  # no word holds white space, so a space can stand for the end of a part and a line feed for that of a word

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark keeps every core busy
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        suffix, as_byte = model["end_of_word_suffix"], printable_bytes()
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {}
        for token, rank in model["vocab"].items():
            if token not in special:
                whole = token.removesuffix(suffix)
                ranks[bytes(map(as_byte.__getitem__, whole)) + self.WORD_END * (whole != token)] = rank
        self.merges = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
        self.line_feed = ranks[b"\n"]
        self.ids: dict[bytes, bytes] = {}

    def encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of every word; all plain words are encoded in one call."""
        lines = b"\n".join([*words, b""]).decode()
        # Only parts of plain words get an end, and what has none is passed over.
        ids = np.array(self.merges.encode_ordinary(self.PLAIN.sub(r"\1 \2 ", lines).lower()), "<u4")
        ends = np.flatnonzero(ids == self.line_feed)
        found = ids.tobytes()
        for word, start, end in zip(words, [0, *(ends[:-1] + 1).tolist()], ends.tolist()):
            yield found[4 * start : 4 * end] if start < end else self.encode_other(word.decode())

    def encode_other(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit numbers."""
        words = [text.encode().split() for text in texts]
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids.clear()
        if new := list(set().union(*words).difference(self.ids)):
            self.ids.update(zip(new, self.encode_words(new)))
        return [b"".join(map(self.ids.__getitem__, own)) for own in words]


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to `tokens`, longest first, none above `longest`."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, *, end_id: int, sequence_tokens: int = 4096) -> DataFrame:
    """Cut every document into sequences of power-of-two length.

    `docs` needs doc_id and text; other columns are ignored. Each text is encoded without
    special tokens and closed by end_id; a null or empty text is the end id alone. Rows
    that repeat a document are packed again, each on its own.

    Returns one row per piece: doc_id, start (ids of the document before the piece),
    length, ids (little-endian unsigned 32-bit numbers), doc_tokens, sequence_id (one
    piece each) and offset in the sequence, always 0. Rows come in runs of one length.
    """
    if sequence_tokens < 1 or sequence_tokens & (sequence_tokens - 1):
        raise ValueError("sequence_tokens must be a power of two")
    end = end_id.to_bytes(4, "little")
    fields = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())])

    def as_batch(bucket: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*bucket), fields)], schema=fields)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer_file) or _encoders.setdefault(tokenizer_file, WordEncoder(tokenizer_file))
        buckets: dict[int, list[tuple]] = defaultdict(list)
        for batch in pieces(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts_of(batch))):
                ids += end
                start = 0
                for length in piece_lengths(len(ids) // 4, sequence_tokens):
                    bucket = buckets[length]
                    bucket.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4))
                    start += length
                    if len(bucket) * max(length, 64) >= BUCKET_TOKENS:
                        yield as_batch(buckets.pop(length))
        yield from map(as_batch, buckets.values())

    cut_docs = docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long")
    return cut_docs.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_length_buckets(sequences: DataFrame, path: str) -> None:
    """Store packed sequences in one folder per length, ready to be read as even batches."""
    sequences.write.partitionBy("length").parquet(path)

