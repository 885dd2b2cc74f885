"""Allow and block URLs by rules kept in a cascade of Bloom filters.

A rule names a host and a path prefix. All rules that could fit a URL can be written down
from the URL alone: one key for each parent domain and each path prefix whose length some
rule has. These keys, over the whole corpus, are the complete universe of questions the
filter will ever be asked. The first filter of a cascade holds the listed keys, the second
the universe's keys that the first wrongly accepts, the third the listed keys that the
second wrongly accepts, and so on until nothing is left. Read alternately, the levels give
exact answers for the universe, so pages are judged where they lie, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadrecon.session import ensure_checkpoint_dir

BITS_PER_KEY = 12
HASHES = 8
#: Listed keys of one cascade. A longer list is dealt over several cascades, each of which
#: judges its own share of the keys, so no task ever holds more than one cascade.
KEYS_PER_CASCADE = 20_000_000

RULES_SCHEMA = "host string, path string, verdict string"


class Bloom:
    """A Bloom filter over texts; `level` makes the filters of a cascade independent."""

    def __init__(self, words: int, level: int, bits: np.ndarray | None = None):
        self.size, self.level = 64 * words, level
        self.bits = np.zeros(8 * words, np.uint8) if bits is None else bits

    def _places(self, keys: list[str]) -> np.ndarray:
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(key, self.level) for key in keys), np.uint64, len(keys))
        step = hashes >> np.uint64(32) | np.uint64(1)
        return (hashes[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) % np.uint64(self.size)

    def add(self, keys: list[str]) -> None:
        places = self._places(keys).ravel()
        np.bitwise_or.at(self.bits, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))

    def accepts(self, keys: list[str]) -> np.ndarray:
        places = self._places(keys)
        return (self.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).all(axis=1)


def _contains(levels: list[Bloom], keys: list[str]) -> np.ndarray:
    """Whether each key is listed: the first level that refuses a key decides."""
    listed = np.zeros(len(keys), bool)
    left = np.arange(len(keys))
    for depth, level in enumerate(levels):
        accepted = level.accepts([keys[i] for i in left])
        listed[left[~accepted]] = depth % 2 == 1
        left = left[accepted]
    listed[left] = len(levels) % 2 == 1
    return listed


def _accepted(keys: DataFrame, level: Bloom) -> DataFrame:
    """The keys that a filter accepts."""

    def test(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(level.accepts(batch.column("key").to_pylist()), pa.bool_()))

    return keys.mapInArrow(test, "key string")


def _bloom_of(keys: DataFrame, size: int, level: int) -> Bloom:
    """One filter of all keys, `size` 64-bit words long: each task fills its own, and the fillings are united."""

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Bloom(size, level)
        for batch in batches:
            own.add(batch.column("key").to_pylist())
        words = own.bits.view(np.int64)
        used = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(words[used])], ["place", "word"])

    parts = keys.mapInArrow(fill, "place long, word long").groupBy("place").agg(F.bit_or("word").alias("word")).toArrow()
    words = np.zeros(size, np.int64)
    words[parts.column("place").to_numpy()] = parts.column("word").to_numpy()
    return Bloom(size, level, words.view(np.uint8))


def build_cascade(listed: DataFrame, universe: DataFrame, *, bits_per_key: int = BITS_PER_KEY) -> list[Bloom]:
    """Filters that tell exactly which keys of the universe are listed.

    Both tables have one column, key, without nulls or repeats. Every level is smaller
    than the last by the share of keys that a filter wrongly accepts.
    """
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    levels: list[Bloom] = []
    while count := inside.count():
        levels.append(_bloom_of(inside, math.ceil(count * bits_per_key / 64), len(levels)))
        inside, outside = _accepted(outside, levels[-1]).checkpoint(), inside
    return levels


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty without `://` or if null."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that would fit a host and path, as host + path, the longest first."""
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(parents, lambda parent: F.transform(lengths, lambda n: F.concat(parent, F.substring(path, F.lit(1), n)))))
    return F.when(host != "", F.array_sort(keys, lambda a, b: F.length(b) - F.length(a)))


def judge_urls(pages: DataFrame, rules: DataFrame, *, default: str = "allow") -> DataFrame:
    """Give every page the verdict of the longest rule that fits its URL.

    `pages` needs page_id and url; other columns are ignored. `rules` has host, path
    (empty or beginning with `/`) and verdict, `allow` or `block`; rules with a null are
    ignored, and of two verdicts for one rule `block` holds. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path.

    Returns one row per page: page_id, host, path, rule (host + path of the rule, or null)
    and verdict, which is `default` where no rule fits, for instance for a null URL.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    listed = (
        rules.dropna().where("host <> ''").groupBy(F.concat("host", "path").alias("key"))
        .agg(F.max("verdict").alias("verdict"), F.max(F.length("path")).alias("n")).checkpoint()
    )
    size, path_lengths = listed.agg(F.count("*"), F.sort_array(F.collect_set("n"))).first()
    judged = split.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), path_lengths or [0]))
    universe = judged.select(F.explode("keys").alias("key")).distinct().checkpoint()
    shares = max(1, math.ceil(size / KEYS_PER_CASCADE))
    share_of = F.pmod(F.xxhash64("key"), F.lit(shares))
    found = []
    for share in range(shares):
        own = listed.where(share_of == share)
        asked = universe.where(share_of == share)
        fits = build_cascade(own.select("key"), asked)
        blocks = build_cascade(own.where("verdict = 'block'").select("key"), own.select("key"))
        # A cascade answers for its own share of the universe only.
        judged = judged.withColumn("asked", F.filter("keys", lambda key: F.pmod(F.xxhash64(key), F.lit(shares)) == share))
        judged = _judge(judged, fits, blocks, f"rule_{share}", f"verdict_{share}")
        found.append(F.struct(F.length(f"rule_{share}").alias("n"), F.col(f"rule_{share}").alias("rule"), F.col(f"verdict_{share}").alias("verdict")))
    best = reduce(lambda a, b: F.when(F.coalesce(b["n"], F.lit(-1)) > F.coalesce(a["n"], F.lit(-1)), b).otherwise(a), found)
    return judged.withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def _judge(pages: DataFrame, fits: list[Bloom], blocks: list[Bloom], rule: str, verdict: str) -> DataFrame:
    """Add the longest listed key among the asked ones of every page, and that key's verdict."""

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [keys or [] for keys in batch.column("asked").to_pylist()]
            asked = list({key for keys in own for key in keys})
            listed = [key for key, fit in zip(asked, _contains(fits, asked)) if fit]
            verdicts = {key: "block" if block else "allow" for key, block in zip(listed, _contains(blocks, listed))}
            rules = [next((key for key in keys if key in verdicts), None) for keys in own]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rules, pa.string()), pa.array([verdicts.get(r) for r in rules], pa.string())],
                [*batch.schema.names, rule, verdict])

    fields = ", ".join(f"{name} {kind}" for name, kind in pages.dtypes)
    return pages.mapInArrow(judge, f"{fields}, {rule} string, {verdict} string")
