"""Remove passages that an earlier document already holds, word for word.

A window is a run of consecutive words. Consecutive windows that share a minimiser (the
least hash of two neighbouring words in the window) form a super-k-mer and travel as one
packed string to the bucket of that minimiser, so a word is moved about three times and
not once for every window it is in. Equal windows have equal minimisers and meet in one
bucket, where sorting brings them together and shows the first document of each exactly.

A minimiser that stands all over the corpus would fill its bucket. So word pairs that a
sample shows to be frequent are minimisers only of windows that have no rarer pair. The
sample decides where windows meet, never which of them are equal.

From every PACKED_BYTES of text a packed string is sent once, for the first document that
holds it, and a bucket keeps only the first holder of those that arrive in several copies.
So a passage that a third of all documents share fills neither the exchange nor its bucket.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadrecon.llm.batches import pieces, runs_of, texts_of

#: Text that a task packs at a time, and that a bucket or a group of documents should hold.
PACKED_BYTES = 4 << 20
BUCKET_BYTES = 3 << 19
#: Text for each partition of an exchange. Tasks get their rows in batches that may hold a whole partition.
PARTITION_BYTES = 8 << 20
#: Windows that a bucket sorts at a time.
SORTED_AT_ONCE = 1 << 17
#: Repeats that a bucket gathers before it hands them on.
REPEATS_AT_ONCE = 1 << 16
#: Occurrences in the corpus that make a word pair frequent, and bits of a pair's hash that tell frequent ones.
FREQUENT, FREQUENT_BITS = 1 << 14, 22
#: The sample for frequent pairs has this share of the text, but at least so many bytes.
SAMPLED_SHARE, SAMPLED_BYTES = 1 / 1024, 16 << 20
#: Stands for a null doc_id, which comes after all others.
NO_ID = np.iinfo(np.int64).max

_SPANS = np.dtype([("doc_id", "<i8"), ("check", "<u4"), ("start", "<i4"), ("words", "<i4")])


def split_words(text: str) -> list[bytes]:
    """The words of a text: what spaces, tabs and line ends separate."""
    return text.encode().split()


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


def pair_hashes(codes: np.ndarray, window: int) -> np.ndarray:
    """Hashes of every two neighbouring words, given by their 64-bit codes; of single words for windows of one."""
    pairs = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:] if window > 1 else codes
    return (pairs ^ pairs >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)


def minimisers(codes: np.ndarray, window: int, frequent: np.ndarray) -> np.ndarray:
    """The least hash of two neighbouring words in every window of words, frequent pairs after all others.

    `frequent` says for the first FREQUENT_BITS bits of a pair's hash whether it is frequent.
    """
    pairs = pair_hashes(codes, window)
    pairs = pairs >> np.uint64(1) | frequent[pairs >> np.uint64(64 - FREQUENT_BITS)].astype(np.uint64) << np.uint64(63)
    span, width = max(1, window - 1), 1
    while 2 * width <= span:
        pairs, width = np.minimum(pairs[:-width], pairs[width:]), 2 * width
    return np.minimum(pairs[: width - span], pairs[span - width :]) if width < span else pairs


def frequent_pairs(docs: DataFrame, window: int, size: int) -> np.ndarray:
    """Beginnings (FREQUENT_BITS bits) of the hashes of frequent word pairs, from a sample of `size` bytes of text."""
    share = min(1.0, max(SAMPLED_SHARE, SAMPLED_BYTES / max(1, size)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            hashes = [pair_hashes(word_codes(split_words(text)).astype(np.uint64), window) for text in texts_of(batch)]
            found, times = np.unique(np.concatenate(hashes) >> np.uint64(64 - FREQUENT_BITS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(times.astype(np.int64))], ["pair", "times"])

    sample = docs.select(F.substring("text", 1, PACKED_BYTES).alias("text")).sample(share, seed=1)
    counted = sample.mapInArrow(count, "pair int, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    return counted.where(F.col("times") >= FREQUENT * share).select("pair").toArrow().column("pair").to_numpy()


class _Packer:
    """Packs the super-k-mers of one stretch of documents, in order of doc_id."""

    def __init__(self, window: int, buckets: int, frequent: np.ndarray):
        self.window, self.buckets = window, buckets
        self.frequent = np.zeros(1 << FREQUENT_BITS, bool)
        self.frequent[frequent] = True

    def rows(self, docs: list[tuple[int, str]]) -> Iterator[tuple[int, bytes, bytes]]:
        """Bucket, packed strings and their spans; known repeats go to no bucket (-1)."""
        docs.sort(key=lambda doc: doc[0])
        texts, codes, lengths, checks = [], [], [], []
        for _, raw in docs:  # the words of one document at a time are objects of their own
            own = split_words(raw)
            codes.append(word_codes(own))
            lengths.append(np.fromiter(map(len, own), np.int32, len(own)))
            checks.append(zlib.crc32(raw.encode()))
            if own:
                texts.append(b" ".join(own))
        sizes = np.fromiter(map(len, codes), np.int64, len(codes))
        if sizes.sum() < self.window:
            return
        ends_of_docs = np.cumsum(sizes)
        doc = np.repeat(np.arange(len(docs), dtype=np.int32), sizes)
        least = minimisers(np.concatenate(codes).astype(np.uint64), self.window, self.frequent)
        whole = doc[: len(least)] == doc[self.window - 1 :]  # windows within one document
        first = np.flatnonzero(whole & np.append(True, (least[1:] != least[:-1]) | (doc[1 : len(least)] != doc[: len(least) - 1])))
        # A super-k-mer ends with the last window before the next one or its document's end.
        last = np.minimum(np.append(first[1:], len(least)), ends_of_docs[doc[first]] - self.window + 1) + self.window - 2
        places = np.append(0, np.cumsum(np.concatenate(lengths) + 1, dtype=np.int64))
        text = b" ".join(texts)
        packed = [text[a:b] for a, b in zip(places[first].tolist(), (places[last + 1] - 1).tolist())]
        spans = np.zeros(len(first), _SPANS)
        spans["doc_id"] = np.array([doc_id for doc_id, _ in docs], np.int64)[doc[first]]
        spans["check"] = np.array(checks, np.uint32)[doc[first]]
        spans["start"] = first - (ends_of_docs - sizes)[doc[first]]
        spans["words"] = last - first + 1
        seen: dict[bytes, int] = {}
        holders = np.fromiter(map(seen.setdefault, packed, spans["doc_id"].tolist()), np.int64, len(packed))
        known = holders < spans["doc_id"]
        if known.any():
            yield -1, b"", spans[known].tobytes()
        bucket = (least[first] % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        order = order[~known[order]]
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        for start, stop in zip(cuts, np.append(cuts[1:], len(order))):
            own = order[start:stop]
            yield int(bucket[own[0]]), b"\n".join(packed[i] for i in own), spans[own].tobytes()


def repeated_spans(strings: list[bytes], spans: np.ndarray, window: int) -> np.ndarray:
    """The spans of words covered by windows that a smaller doc_id holds as well.

    `strings` are super-k-mers and `spans` say where each comes from. Sorting all their
    windows, with documents in order, puts the first holder of each window in front.
    """
    order = np.argsort(spans["doc_id"], kind="stable")
    data = b"\n".join([*(strings[i] for i in order), b""])
    text = np.frombuffer(data, np.uint8)
    spans = spans[order]
    ends = np.flatnonzero((text == 0x20) | (text == 0x0A))
    starts = np.append(0, ends[:-1] + 1)
    string = np.repeat(np.arange(len(spans)), spans["words"])
    first = np.flatnonzero(string[: len(string) - window + 1] == string[window - 1 :])
    stops = ends[first + window - 1]
    # Equal windows have equal sums of bytes, so they are sorted together, part by part.
    sums = np.append(0, np.cumsum(np.add.reduceat(text, starts, dtype=np.int64) - text[ends]))
    part = (sums[first + window] - sums[first]) % (len(first) // SORTED_AT_ONCE + 1)
    again = np.zeros(len(first), bool)
    for own in (np.flatnonzero(part == i) for i in range(len(first) // SORTED_AT_ONCE + 1)):
        if not len(own):
            continue
        windows = pa.array([data[a:b] for a, b in zip(starts[first[own]].tolist(), stops[own].tolist())], pa.binary())
        rank = pc.array_sort_indices(windows)
        ordered = windows.take(rank)
        new = np.append(True, pc.not_equal(ordered[1:], ordered[:-1]).to_numpy(zero_copy_only=False).astype(bool))
        rank = own[rank.to_numpy()]
        holder = spans["doc_id"][string[first[rank]]]
        first_holder = holder[np.flatnonzero(new)][np.cumsum(new) - 1]
        again[rank] = first_holder < holder
    first = first[again]
    if not len(first):
        return spans[:0]
    # Windows in a row of one string make one span.
    begins = np.append(True, (np.diff(first) != 1) | (np.diff(string[first]) != 0))
    at = np.flatnonzero(begins)
    found = spans[string[first[at]]].copy()
    found["start"] += (first[at] - np.searchsorted(string, string[first[at]])).astype(np.int32)
    found["words"] = np.diff(np.append(at, len(first))) + window - 1
    return found


def by_group(spans: np.ndarray, groups: int) -> pa.RecordBatch:
    """Deal spans out by the group of their documents, one row for each group."""
    ids = spans["doc_id"].astype(np.uint64)
    mixed = (ids ^ ids >> np.uint64(16) ^ ids >> np.uint64(32)).astype(np.int64)
    group = np.mod(mixed, groups)
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
    rows = [spans[own].tobytes() for own in np.split(order, cuts[1:])] if len(cuts) else []
    return pa.RecordBatch.from_arrays([pa.array(group[order[cuts]], pa.int64()), pa.array(rows, pa.binary())], ["grp", "spans"])


def group_of(doc_id: Column, groups: int) -> Column:
    """The group that by_group gives a document."""
    high, low = F.shiftrightunsigned(doc_id, 32), F.shiftrightunsigned(doc_id, 16)
    return F.pmod(doc_id.bitwiseXOR(low).bitwiseXOR(high), F.lit(groups).cast("long"))


def find_repeats(docs: DataFrame, window: int, buckets: int, groups: int, partitions: int, frequent: np.ndarray) -> DataFrame:
    """Rows (grp, spans) that together say which words of which document are repeats."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(window, buckets, frequent)
        squeeze = zstandard.ZstdCompressor(level=3).compress

        def flush(held: list[tuple[int, str]]) -> pa.RecordBatch:
            rows = [(bucket, squeeze(strings), squeeze(spans)) for bucket, strings, spans in packer.rows(held)]
            columns = zip(*rows) if rows else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.binary(), pa.binary()))],
                                              ["bucket", "strings", "spans"])

        held: list[tuple[int, str]] = []
        size = 0
        for batch in pieces(batches, max_bytes=PACKED_BYTES // 8):
            more = batch.get_total_buffer_size() if batch.num_rows == 1 else PACKED_BYTES // 8
            if held and size + more > PACKED_BYTES:
                yield flush(held)
                held, size = [], 0
            held += zip(pc.fill_null(batch.column("doc_id"), NO_ID).to_pylist(), texts_of(batch))
            size += more
        yield flush(held)

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for bucket, rows in runs_of(batches, "bucket"):
            strings, spans, repeated, first_holder = [], [], [], {}
            for row in rows:
                own = np.frombuffer(expand(row["spans"]), _SPANS)
                if bucket < 0:
                    yield by_group(own, groups)
                    continue
                packed = expand(row["strings"]).split(b"\n")
                ids = own["doc_id"]
                holders = np.fromiter(map(first_holder.setdefault, packed, ids.tolist()), np.int64, len(packed))
                for i in np.flatnonzero(holders > ids).tolist():
                    first_holder[packed[i]] = min(first_holder[packed[i]], int(ids[i]))
                # A string that a document before it holds needs no sorting, however many share it.
                known = holders < ids
                repeated.append(own[known])
                spans.append(own[~known])
                strings += [packed[i] for i in np.flatnonzero(~known).tolist()]
                if sum(map(len, repeated)) > REPEATS_AT_ONCE:
                    yield by_group(np.concatenate(repeated), groups)
                    repeated = []
            if spans:
                yield by_group(np.concatenate([*repeated, repeated_spans(strings, np.concatenate(spans), window)]), groups)

    packed = docs.mapInArrow(pack, "bucket long, strings binary, spans binary")
    # What a task knows to be repeated needs no sorting and is spread over all partitions.
    spread = F.when(F.col("bucket") < 0, F.xxhash64("spans")).otherwise(F.col("bucket"))
    return packed.repartition(partitions, spread).sortWithinPartitions("bucket").mapInArrow(sort, "grp long, spans binary")


def remove_repeated_passages(docs: DataFrame, *, window: int = 13) -> DataFrame:
    """Drop every word covered by a window that also starts in a document of smaller doc_id.

    Windows are judged on the input, not on what is left of it. Of several equal documents
    the one with the smallest doc_id stays whole. `docs` needs doc_id and text; other
    columns are passed on, and columns named n_words or n_removed are replaced. A null
    text has no words. A document without a doc_id comes after all others. Rows with one
    doc_id do not count as repeats of each other.

    Returns every row with n_words and n_removed (long). Its text stays as it was if
    nothing was removed, else it is the kept words joined by one space.
    """
    docs = docs.drop("n_words", "n_removed")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / BUCKET_BYTES))
    partitions = max(1, math.ceil(size / PARTITION_BYTES))
    frequent = frequent_pairs(docs, window, size) if groups > 1 else np.zeros(0, np.int32)
    marks = find_repeats(docs.select("doc_id", "text"), window, groups, groups, partitions, frequent)
    group = group_of(F.coalesce("doc_id", F.lit(int(NO_ID))), groups)
    grouped = docs.select(group.alias("grp"), F.struct(*docs.columns).alias("doc"), F.lit(None).cast("binary").alias("spans"))
    marks = marks.select("grp", F.lit(None).cast(grouped.schema["doc"].dataType).alias("doc"), "spans")

    names = docs.columns

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found = None, {}
        flat = (pa.RecordBatch.from_arrays([*batch.columns, batch.column("doc").field("text")], ["grp", "doc", "spans", "text"]) for batch in batches)
        for batch in pieces(flat):
            rows, words_of, removed, texts = [], [], [], []
            ids = pc.fill_null(batch.column("doc").field("doc_id"), NO_ID).to_pylist()
            columns = (batch.column(name).to_pylist() for name in ("grp", "spans", "text"))
            for row, (doc_id, group, spans, text) in enumerate(zip(ids, *columns)):
                if group != current:
                    current, found = group, {}
                if spans is not None:
                    _collect(found, np.frombuffer(spans, _SPANS))
                    continue
                words = split_words(text or "")
                kept = _kept(words, found.get((doc_id, zlib.crc32((text or "").encode()))))
                rows.append(row)
                words_of.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(text if len(kept) == len(words) else b" ".join(kept).decode())
            columns = dict(zip(names, batch.column("doc").take(pa.array(rows, pa.int64())).flatten()))
            columns |= {"text": pa.array(texts, pa.string()), "n_words": pa.array(words_of, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    fields = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    # In each group the spans come first, then the documents one by one.
    return (
        grouped.unionByName(marks).repartition(partitions, "grp").sortWithinPartitions("grp", F.col("spans").isNull())
        .mapInArrow(remove, f"{fields}, n_words long, n_removed long")
    )


def _collect(found: dict[tuple[int, int], list[np.ndarray]], spans: np.ndarray) -> None:
    """File spans under their documents."""
    order = np.lexsort((spans["check"], spans["doc_id"]))
    spans = spans[order]
    new = np.flatnonzero(np.append(True, (np.diff(spans["doc_id"]) != 0) | (np.diff(spans["check"].astype(np.int64)) != 0)))
    for start, stop in zip(new.tolist(), [*new[1:].tolist(), len(spans)]):
        found.setdefault((int(spans["doc_id"][start]), int(spans["check"][start])), []).append(spans[start:stop])


def _kept(words: list[bytes], spans: list[np.ndarray] | None) -> list[bytes]:
    """The words that no span covers."""
    if not spans:
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    for own in spans:
        np.add.at(depth, own["start"], 1)
        np.add.at(depth, own["start"] + own["words"], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
