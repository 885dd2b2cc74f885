"""Operators on documents against brute force, the tokenizers library and round trips."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadrecon.llm import bpe, fingerprints, language, language_model, packing, simhash, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARIES = os.environ["TOKENIZER_DIR"]


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text)


def without_repeats(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, list[str]]]:
    """Words and kept words of every text, window by window."""
    first, kept = {}, {}
    for doc_id in sorted(texts):
        words = WORD.findall(texts[doc_id] or "")
        covered = [False] * len(words)
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i : i + window]), doc_id) < doc_id:
                covered[i : i + window] = [True] * window
        kept[doc_id] = len(words), [word for word, gone in zip(words, covered) if not gone]
    return kept


@pytest.mark.parametrize("window", [13, 2])
def test_repeated_passages_go(odd_docs, odd_texts, window):
    expected = without_repeats(odd_texts, window)
    rows = substring_dedup.remove_repeated_passages(odd_docs, window=window).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        n_words, kept = expected[row.doc_id]
        assert (row.n_words, row.n_removed) == (n_words, n_words - len(kept)), row.doc_id
        assert WORD.findall(row.text or "") == kept
        assert row.fingerprint == "mine"
        if not row.n_removed:
            assert row.text == odd_texts[row.doc_id]


def test_passages_of_rows_without_or_with_equal_ids(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, passage), (1, passage), (1, f"z {passage}"), (None, passage), (2, f"own words {passage}")]
    found = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 9, row.n_words, row.n_removed) for row in found) == [(1, 20, 0), (1, 20, 0), (1, 21, 0), (2, 22, 20), (9, 20, 20)]


def test_encoding_agrees_with_the_tokenizer(odd_docs, odd_texts):
    file = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    rows = bpe.decode_ids(bpe.encode_texts(odd_docs, file), file).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        text = odd_texts[row.doc_id] or ""
        assert row.ids == library.encode(text, add_special_tokens=False).ids, row.doc_id
        assert row.text == library.decode(row.ids, skip_special_tokens=False) == text


@pytest.mark.parametrize("words", ["word so", "слово так", "λόγος καὶ"])
def test_shared_passages_are_encoded_once(words, monkeypatch):
    """A passage gives the same chunks wherever it stands, in any script, and its ids stay those of the library."""
    file = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    coder, library = bpe.ByteCoder(file), Tokenizer.from_file(file)
    passage = " ".join(f"{words}{i} {words}" for i in range(2000))
    encoded = []
    ids_of = coder.ids_of
    monkeypatch.setattr(coder, "ids_of", lambda text: encoded.append(len(text)) or ids_of(text))
    for head in ("one", "quite another"):
        encoded.clear()
        text = f"{head} {passage}"
        assert np.frombuffer(coder.encode(text.encode()), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert sum(encoded) < len(passage.encode()) / 4  # joins and the first chunk only


def test_joins_are_repaired_in_any_text(monkeypatch):
    """Many short chunks of made-up text, cut inside words, white space, contractions and special tokens."""
    file = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    coder, library = bpe.coder_of(file), Tokenizer.from_file(file)
    monkeypatch.setattr(bpe, "CHUNK_CHARS", 7)
    monkeypatch.setattr(bpe, "LEAST_CHARS", 3)
    draw = random.Random(3)
    parts = ["don't", "we'll", "'re", " ", "   ", "\n\n", "\t", "\u3000", "\xa0", "\x1c", "漢字、かな。", "слово", "12345", "½", "...", "<|endoftext|>", "<|end", "é", "e\u0301",
             "\U0001f600", "internationalisation", "y" * 90]
    for _ in range(1500):
        text = "".join(draw.choices(parts, k=draw.randint(1, 60)))
        assert np.frombuffer(coder.encode(text.encode()), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_packing_keeps_every_token_once(odd_docs, odd_texts):
    file = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    found = defaultdict(list)
    rows = packing.pack_documents(odd_docs, file, end_id=2, sequence_tokens=256).collect()
    for row in rows:
        found[row.doc_id].append(row)
        assert row.length & (row.length - 1) == 0 and row.length <= 256 and row.offset == 0
    assert len({row.sequence_id for row in rows}) == len(rows)
    by_task = groupby(sorted((row.sequence_id >> 33, row.sequence_id, row.length) for row in rows), key=lambda row: row[0])
    for _, own in by_task:  # few enough for one bucket of each length
        lengths = [length for length, _ in groupby(length for *_, length in own)]
        assert len(lengths) == len(set(lengths))
    assert found.keys() == odd_texts.keys()
    for doc_id, own in found.items():
        own.sort(key=lambda row: row.start)
        ids = np.frombuffer(b"".join(row.ids for row in own), "<u4").tolist()
        assert ids == library.encode(odd_texts[doc_id] or "", add_special_tokens=False).ids + [2], doc_id
        assert [row.start for row in own] == np.cumsum([0] + [row.length for row in own])[:-1].tolist()
        assert {row.doc_tokens for row in own} == {len(ids)}


def test_length_buckets_hold_all_sequences(spark, odd_docs, tmp_path):
    packed = packing.pack_documents(odd_docs, os.path.join(VOCABULARIES, "word_bpe_49k.json"), end_id=2)
    packing.write_length_buckets(packed, str(tmp_path / "packed"))
    stored = spark.read.parquet(str(tmp_path / "packed"))
    assert stored.count() == packed.count()
    assert stored.where(F.octet_length("ids") != 4 * F.col("length")).count() == 0


def simhash_of(text: str | None) -> int:
    words = WORD.findall(lower(text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest id that links of at most `distance` bits reach, pair by pair."""
    group = {key: key for key in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= distance and group[a] > group[b]:
                    group[a] = group[b]
                    changed = True
    return group


def test_near_duplicate_groups(odd_docs, odd_texts):
    prints = {doc_id: simhash_of(text) for doc_id, text in odd_texts.items()}
    groups = components(prints, 2)
    rows = simhash.near_duplicates(odd_docs).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == prints
    assert {row.doc_id: row.component_id for row in rows} == groups


@pytest.mark.parametrize("levels", [0, 3, 7])
def test_trie_finds_every_close_pair(spark, levels):
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 2**63, 40, np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (2, 40, 30)).astype(np.uint64)
    values = np.unique(centres[:, None] ^ flips[0] ^ flips[1])
    links = simhash.trie_links(spark.createDataFrame([(int(x),) for x in values.view(np.int64)], "fingerprint long"), 2, levels).collect()
    assert all((link.src ^ link.dst).bit_count() <= 2 or (link.src % 2**64 ^ link.dst % 2**64).bit_count() <= 2 for link in links)
    parent = {int(x): int(x) for x in values.view(np.int64)}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for link in links:
        parent[root(link.src)] = root(link.dst)
    signed = values.view(np.int64)
    for i, value in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values ^ value) <= 2):
            assert root(int(signed[i])) == root(int(signed[j]))


def test_fingerprints_tell_edited_from_other_texts(odd_docs, odd_texts):
    rows = {row.doc_id: row.fingerprint for row in fingerprints.fingerprint_documents(odd_docs).collect()}
    assert rows[3] == rows[200] and rows[300] == rows[301] == ""
    long = odd_texts[311]
    other = " ".join(reversed(long.split()))
    print_of = fingerprints.fingerprint_of
    edited = long[: 2 * len(long) // 3] + other[: len(long) // 3]
    assert fingerprints.likeness(print_of(long), print_of(long)) == 1
    assert 0.5 < fingerprints.likeness(print_of(long), print_of(edited)) < 0.9
    assert fingerprints.likeness(print_of(long), print_of(other)) < 0.05
    moved = print_of("Something new in front. " + long)
    assert fingerprints.likeness(print_of(long), moved) > 0.95


def test_near_copies_of_any_length_are_alike(odd_texts):
    long, print_of = odd_texts[311], fingerprints.fingerprint_of
    for length in range(390, 411):
        assert fingerprints.likeness(print_of(long[:400]), print_of(long[:length])) > 0.9
    # The last third gives way to a short text, as when a document is shortened.
    assert fingerprints.likeness(print_of(long[:450]), print_of(long[:300] + "x" * 20)) > 0.6


def test_closed_syncmers_have_their_least_part_at_an_edge():
    text = " ".join(f"{i * 7919 % 1000}ab" for i in range(300))
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    k, s, places = fingerprints.K, fingerprints.S, fingerprints.closed_syncmers(points)[0].tolist()
    parts = fingerprints._hashes(points, s).tolist()
    expected = [i for i in range(len(text) - k + 1) if min(parts[i : i + k - s + 1]) in (parts[i], parts[i + k - s])]
    assert places == expected and max(np.diff(places)) <= k - s


def test_languages_are_told_apart(spark):
    syllables = {"aa": ["tho", "ing", "wes", "ack"], "bb": ["ção", "ões", "lha", "vei"], "cc": ["sch", "ung", "keit", "über"]}
    draw = np.random.default_rng(3)
    text = lambda lang: " ".join("".join(draw.choice(syllables[lang], 2)) for _ in range(25))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 4 <> 2"), per_language=30)
    assert (model.weights == 0).mean() > 0.5  # the L1 penalty leaves most n-grams out
    asked = docs.where("doc_id % 4 = 2").unionByName(spark.createDataFrame([(900, None, None), (901, "12 !?", "aa"), (902, "", None)], docs.schema))
    for row in language.identify_languages(asked.withColumn("lang_pred", F.lit(1)), model).collect():
        assert 0 <= row.lang_score <= 1
        assert row.lang_pred == ("und" if row.doc_id >= 900 else row.lang)


def test_temperature_follows_the_share_of_errors():
    """Scores that are right three times in four should say so."""
    scores = np.tile([[8.0, 0.0]], (400, 1))
    labels = (np.arange(400) % 4 == 0).astype(int)
    temperature = language.fit_temperature(scores, labels)
    assert abs(1 / (1 + math.exp(-8 / temperature)) - 0.75) < 0.03


def test_language_model_scores(odd_docs, odd_texts):
    learned = lambda doc_id: doc_id % 5 != 1
    tokens = {doc_id: [*WORD.findall(lower(text or "")), ""] for doc_id, text in odd_texts.items()}
    words, pairs = Counter(), Counter()
    for doc_id, own in tokens.items():
        if learned(doc_id):
            words.update(own)
            pairs.update(zip(["", *own], own))
    total, distinct = sum(words.values()), len(words)
    rows = language_model.score_texts(odd_docs, F.col("doc_id") % 5 != 1).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.learned, row.n_tokens, row.train_tokens) == (learned(row.doc_id), len(own), total)
        assert row.n_known == sum(words[word] > 0 for word in own)
        alone = [(words[word] + 1) / (total + distinct + 1) for word in own]
        assert math.isclose(row.base_score, sum(map(math.log10, alone)), rel_tol=1e-9)
        # Every mixture lies between its two estimates.
        after = [pairs[pair] / words[pair[0]] if words[pair[0]] else p for pair, p in zip(zip(["", *own], own), alone)]
        most = sum(math.log10(max(a, b)) for a, b in zip(alone, after))
        assert row.score <= most + 1e-9


def test_mixture_weights_come_from_all_groups(odd_docs, monkeypatch):
    """How documents are dealt into groups does not change their scores."""
    scores = []
    for size in (language_model.GROUP_BYTES, 10_000):
        monkeypatch.setattr(language_model, "GROUP_BYTES", size)
        scores.append({row.doc_id: row.score for row in language_model.score_texts(odd_docs, F.col("doc_id") % 5 != 1).collect()})
    assert scores[1] == pytest.approx(scores[0], rel=1e-9)


def test_ngram_counts_through_several_levels(odd_docs, monkeypatch):
    """Scores are the same when bundles of groups split the parts of the hash range further."""
    score = lambda: {row.doc_id: tuple(row) for row in language_model.score_texts(odd_docs, F.col("doc_id") % 5 != 1).collect()}
    whole = score()
    for name, size in (("GROUP_BYTES", 5_000), ("PART_BYTES", 20_000), ("FAN_OUT", 3)):
        monkeypatch.setattr(language_model, name, size)
    split = score()
    assert split.keys() == whole.keys()
    for doc_id, row in whole.items():
        assert split[doc_id] == pytest.approx(row, rel=1e-9)


def test_questions_grow_with_the_texts(spark):
    """Twice the documents, in random order, give about twice the rows of questions and answers."""
    rows = []
    for count in (400, 800):
        docs = spark.range(count).orderBy(F.xxhash64("id")).select(
            F.col("id").alias("doc_id"), F.concat_ws(" ", *(F.hex(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(500))) for i in range(40))).alias("text"),
            F.lit(True).alias("learned"), F.pmod(F.xxhash64("id"), F.lit(count // 10)).alias("grp"))
        asked = language_model.ask_counts(docs, 4)
        rows.append((asked.count(), language_model.count_ngrams(asked, count // 10, 4, 3).count()))
    assert all(1.5 < after / before < 2.5 for before, after in zip(*rows))


def test_mixture_weights_find_the_share_they_were_made_with():
    """Tokens drawn from a known mixture give its weight back."""
    width = 2 * language_model.STEPS * language_model.REACH + 1
    ratios = np.zeros((2, width))
    # Ratio 10 where the context is right: a tenth of the base's mass, all of the context's.
    share = 0.3
    ratios[0, language_model.STEPS * (language_model.REACH + 1)] = 1e6 * (share + (1 - share) * 0.1)
    ratios[0, 0] = 1e6 * (1 - share) * 0.9
    weights = language_model.learn_weights(ratios)
    assert abs(weights[0] - share) < 0.01 and weights[1] == 0.5


def test_empty_tables_give_empty_results(no_docs):
    word_file, byte_file = (os.path.join(VOCABULARIES, name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    model = language.train(no_docs)
    assert model.languages == []
    for result in (
        substring_dedup.remove_repeated_passages(no_docs), packing.pack_documents(no_docs, word_file, end_id=2), simhash.near_duplicates(no_docs),
        bpe.decode_ids(bpe.encode_texts(no_docs, byte_file), byte_file), fingerprints.fingerprint_documents(no_docs),
        language.identify_languages(no_docs, model), language_model.score_texts(no_docs, F.lit(True)),
    ):
        assert result.collect() == []


def test_language_of_a_long_text_is_that_of_its_parts(monkeypatch, spark):
    """N-grams are taken block by block, with the same result wherever blocks end."""
    rows = [(i, f"{text} {i}", lang) for i in range(30) for lang, text in (("en", "the house and the way"), ("de", "das Haus und der Weg"))]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["the way " * 50, "", "und das Haus " * 30, "x"]
    whole = language.predict(model, texts)
    monkeypatch.setattr(language, "BLOCK", 7)
    parts = language.predict(model, texts)
    assert whole[0] == parts[0] and np.allclose(whole[1], parts[1])
    assert whole[0][0] == "en" and whole[0][1] == "und" and whole[0][2] == "de"


def test_passages_are_sorted_in_parts_over_partitions_of_bounded_size(spark, monkeypatch):
    words = [" ".join(f"w{i * 31 % 97 + j}" for j in range(60)) for i in range(40)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(words + words[:20])], "doc_id long, text string")
    expected = sorted(map(tuple, substring_dedup.remove_repeated_passages(docs).collect()))
    monkeypatch.setattr(substring_dedup, "PARTITION_BYTES", 1000)
    found = substring_dedup.remove_repeated_passages(docs)
    assert sorted(map(tuple, found.collect())) == expected
    assert found.rdd.getNumPartitions() > 10

    spans = np.zeros(4, substring_dedup._SPANS)
    spans["doc_id"], spans["words"] = range(4), 60
    strings = [text.encode() for text in (words[0], words[1], words[0], words[1])]
    whole = substring_dedup.repeated_spans(strings, spans, 13)
    monkeypatch.setattr(substring_dedup, "SORTED_AT_ONCE", 10)
    assert len(whole) and np.array_equal(substring_dedup.repeated_spans(strings, spans, 13), whole)


def test_frequent_word_pair_fills_no_bucket(spark, monkeypatch):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    codes = substring_dedup.word_codes([word.encode() for word in words]).astype(np.uint64)
    least = int(np.argmin(substring_dedup.pair_hashes(codes, 13)))  # as a minimiser, this pair would win in every window
    pair = " ".join(words[least : least + 2])
    texts = [" ".join(f"{' '.join(draw.choices(words, k=8))} {pair}" for _ in range(40)) for _ in range(50)]
    monkeypatch.setattr(substring_dedup, "FREQUENT", 1000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    frequent = substring_dedup.frequent_pairs(docs, 13, sum(map(len, texts)))
    assert len(frequent) == 1

    def fullest(known: np.ndarray) -> float:
        sizes = [len(strings) for _, strings, _ in substring_dedup._Packer(13, 20, known).rows(list(enumerate(texts)))]
        return max(sizes) / sum(sizes)

    assert fullest(frequent[:0]) > 0.5
    assert fullest(frequent) < 0.15


def test_near_duplicates_are_fingerprinted_once(odd_docs):
    plan = simhash.keep_first_rows(odd_docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_new_plain_words_are_encoded_together(monkeypatch):
    encoder = packing.WordEncoder(os.path.join(VOCABULARIES, "word_bpe_49k.json"))
    words = ["Straße,", "K", "ÀB?!", "|", "it's", "a-b", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}." for i in range(600))]
    expected = [np.array(encoder.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes() for word in words]
    others = []
    encode_other = encoder.encode_other
    monkeypatch.setattr(encoder, "encode_other", lambda word: others.append(word) or encode_other(word))
    assert encoder.encode(words) == expected
    assert sorted(others) == ["a-b", "it's"]
