"""Byte-level BPE encoding that reuses chunks, and decoding.

A rolling hash of the last characters cuts every text where its content says so, so a passage
that several documents share is cut alike in all of them and its chunks are encoded once.
A cut may fall inside a token. So each join of two chunks is repaired: the text around it is
encoded again, from a boundary in one chunk to a boundary in the next, and what comes out has
to agree with both chunks beyond these boundaries. Until it does, the stretch grows into the
chunks that follow, at most to the end of the text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadrecon.llm.batches import lists_of, pieces, texts_of

#: How a byte-level tokenizer of this family splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A cut falls after one character in so many, on average, and never closer than the least distance after another.
CHUNK_CHARS, LEAST_CHARS = 1024, 64
#: White space after anything else, and punctuation after an ideograph or kana, start a new
#: piece for every byte-level tokenizer of this family, whatever stands around.
STABLE = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[ぁ-ゖァ-ヺ一-龥])(?=[、。，！？；：])")
#: Bytes of chunk texts whose ids a task remembers; the memory is emptied when it is full.
REMEMBERED_BYTES = 24 << 20

#: White space of this length or more is encoded without the split pattern, whose matcher gives up on it.
LONG_SPACE = 100_000
SPACE = "\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_coders: dict[str, "ByteCoder"] = {}


class Chunk(NamedTuple):
    """A chunk's ids (4 bytes each) and its first two and last two stable boundaries: characters and ids before each."""

    ids: bytes
    head: list[tuple[int, int]]
    tail: list[tuple[int, int]]


def coder_of(tokenizer_file: str) -> "ByteCoder":
    """The coder of a vocabulary file, made once in a process."""
    return _coders.get(tokenizer_file) or _coders.setdefault(tokenizer_file, ByteCoder(tokenizer_file))


def printable_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [byte for byte in range(256) if byte not in kept]
    return {chr(byte): byte for byte in kept} | {chr(256 + i): byte for i, byte in enumerate(moved)}


class ByteCoder:
    """Encodes and decodes as the tokenizer of a vocabulary file does."""

    def __init__(self, tokenizer_file: str):
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        as_byte = printable_bytes()
        ranks = {bytes(map(as_byte.__getitem__, token)): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merged = [spec["model"]["vocab"][left + right] for left, right in merges]
        if any(a >= b for a, b in pairwise(merged)):
            raise ValueError(f"{tokenizer_file}: ids do not follow the order of the merges")
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.bytes_of = {rank: token for token, rank in ranks.items()} | {i: text.encode() for text, i in special.items()}
        self.token_bytes = np.array([len(self.bytes_of.get(i, b"")) for i in range(max(self.bytes_of) + 1)])
        self.token_starts = np.cumsum(self.token_bytes) - self.token_bytes
        self.all_bytes = np.frombuffer(b"".join(self.bytes_of.get(i, b"") for i in range(len(self.token_bytes))), np.uint8)
        self.longest_special = max((len(text.encode()) for text in special), default=0)
        # A run of white space leaves its last character to the word after it, but not to a special token or the end.
        after = "|".join(["\\Z", *map(re.escape, special)])
        self.long_space = re.compile(f"(?<![{SPACE}])[{SPACE}]{{{LONG_SPACE},}}(?:(?={after})|(?=[{SPACE}]))")
        self.special_ids = special
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.chunks: dict[str, Chunk | None] = {}
        self.remembered = 0

    def parts_of(self, text: bytes) -> Iterator[np.ndarray]:
        """The ids of a text, in parts."""
        whole, at = text.decode(), 0
        if len(whole) >= LONG_SPACE:
            for run in self.long_space.finditer(whole):
                yield self.encoding.encode_to_numpy(whole[at : run.start()], allowed_special="all")
                yield np.array(self.encoding._encode_single_piece(run[0].encode()), np.uint32)
                at = run.end()
        yield self.encoding.encode_to_numpy(whole[at:], allowed_special="all")

    def ids_of(self, text: bytes) -> bytes:
        return b"".join(part.astype("<i4").tobytes() for part in self.parts_of(text))

    def count(self, text: bytes) -> int:
        """How many ids a text has."""
        return sum(map(len, self.parts_of(text)))

    def chunk_of(self, text: str) -> Chunk | None:
        """A chunk's ids and boundaries, worked out only if the task does not remember them; None without two boundaries."""
        if text in self.chunks:
            return self.chunks[text]
        if self.remembered > REMEMBERED_BYTES:
            self.chunks.clear()
            self.remembered = 0
        head = [gap.start() for gap in islice(STABLE.finditer(text), 2)]
        found = None
        if len(head) == 2:
            tail = [gap.start() for gap in STABLE.finditer(text, max(0, len(text) - LEAST_CHARS // 2))][-2:]
            if len(tail) < 2:
                tail = [gap.start() for gap in STABLE.finditer(text)][-2:]
            ids = self.ids_of(text.encode())
            ends = np.cumsum(self.token_bytes[np.frombuffer(ids, "<i4")])
            places = [*head, *tail]
            at = places if text.isascii() else [len(text[:place].encode()) for place in places]
            tokens = (np.searchsorted(ends, at, side="right")).tolist()
            found = Chunk(ids, list(zip(head, tokens[:2])), list(zip(tail, tokens[2:])))
        self.chunks[text] = found
        self.remembered += len(text)
        return found

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        whole, at, ids = text.decode(), 0, []
        for special in self.special.finditer(whole):
            ids += [self.joined(whole[at : special.start()]), self.special_ids[special[0]].to_bytes(4, "little")]
            at = special.end()
        return b"".join([*ids, self.joined(whole[at:])])

    def joined(self, text: str) -> bytes:
        """The ids of a text without special tokens, from those of its chunks and repaired joins."""
        cuts = [0, *content_cuts(text), len(text)]
        if len(cuts) == 2:
            return self.ids_of(text.encode())
        done: list[bytes] = []
        # The open stretch starts at `opened`; the ids up to its join are `agreed` already.
        opened, agreed = 0, b""
        for start, stop in pairwise(cuts):
            chunk = self.chunk_of(text[start:stop])
            if chunk is None:
                continue
            (_, first), (place, second) = chunk.head
            after = chunk.ids[4 * first : 4 * second]
            again = self.ids_of(text[opened : start + place].encode())
            if not (again.startswith(agreed) and again.endswith(after) and len(again) >= len(agreed) + len(after)):
                continue
            (place, before), (_, last) = chunk.tail
            done += [again[len(agreed) : len(again) - len(after)], chunk.ids[4 * first : 4 * last]]
            opened, agreed = start + place, chunk.ids[4 * before : 4 * last]
        again = self.ids_of(text[opened:].encode())
        if not again.startswith(agreed):
            return self.ids_of(text.encode())
        return b"".join([*done, again[len(agreed) :]])

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are not valid UTF-8 become replacement characters."""
        sizes = self.token_bytes[ids]
        shifts = self.token_starts[ids] - np.cumsum(sizes) + sizes
        return self.all_bytes[np.repeat(shifts, sizes) + np.arange(sizes.sum())].tobytes().decode("utf-8", "replace")


def content_cuts(text: str) -> list[int]:
    """Where the hash of the last 16 characters cuts a text."""
    if len(text) < 2 * LEAST_CHARS:
        return []
    rolling, factor = np.frombuffer(text.encode("utf-32-le"), np.uint32).copy(), 0x9E3779B1
    for step in (1, 2, 4, 8):  # the hash of the last 1, 2, 4, 8, then 16 characters
        rolling[step:] = rolling[step:] + rolling[:-step] * np.uint32(factor)
        factor = factor * factor % 2**32
    cuts = np.flatnonzero((rolling >> np.uint32(8)) % np.uint32(CHUNK_CHARS) == 0) + 1
    return cuts[(np.diff(cuts, prepend=0) >= LEAST_CHARS) & (cuts < len(text))].tolist()


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode whole texts: doc_id and ids (array of int), one row per input row.

    Strings of the vocabulary's special tokens in a text become their ids; no other
    special token is added. A null or empty text has no ids. Other columns are ignored.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(tokenizer_file)
        for batch in pieces(batches):
            ids = [coder.encode(text.encode()) for text in texts_of(batch)]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists_of(np.frombuffer(b"".join(ids), "<i4"), lengths, pa.int32())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ids: doc_id, ids and text; null ids give the empty text.

    Special tokens are kept, and bytes that are not valid UTF-8 become replacement
    characters.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(tokenizer_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [coder.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
