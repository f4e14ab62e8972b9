"""Quality, packing, sharding, search, counts, mixing and fingerprints, over small rows made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelmart.llm import fingerprints, mixing, neighbours, packing, quality, sharding, token_counts
from panelmart.llm.tokens import TokenCounter, WordCachedTokenizer, tokenizer_file

ROWS = "doc_id long, text string, source string, size string"
ODD_TEXTS = [None, "", " ", "a   b\n\n c \t d", "x<|endoftext|> y \x01 z", "İ ΑΣ Σ ß é é", "日本 語　x", "a\x1cb\x85c ²½ 12ab", "it's we'll", "w " * 5000]


def docs_of(spark, texts=None):
    rng = random.Random(4)
    texts = texts or ODD_TEXTS + [" ".join(rng.choice(["the", "Of", "and,", "x1"]) for _ in range(rng.randint(1, 300))) for _ in range(150)]
    return spark.createDataFrame([(i, t, [None, "b", "a", "c"][i % 4], "clash") for i, t in enumerate(texts)], ROWS)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_library_s_tokens(name):
    encoder = WordCachedTokenizer(tokenizer_file(name), max_words=5)
    texts = [t or "" for t in ODD_TEXTS]
    want = [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.ids(texts)] == want
    assert TokenCounter(tokenizer_file(name)).count(texts) == [len(x) for x in want]


def test_token_counts_are_cached_and_reused(spark, scratch):
    docs, spec = docs_of(spark), tokenizer_file("byte_bpe_50k.json")
    first = token_counts.count_tokens(docs, spec, f"{scratch}/cache").orderBy("doc_id").collect()
    stored = spark.read.parquet(f"{scratch}/cache").count()
    assert stored == docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    again = token_counts.count_tokens(docs.union(docs), spec, f"{scratch}/cache")
    assert again.count() == 2 * len(first) and spark.read.parquet(f"{scratch}/cache").count() == stored
    assert [r.n_tokens for r in first] == TokenCounter(spec).count([r.text for r in docs.orderBy("doc_id").collect()])


def test_packing_round_trip(spark):
    docs, spec = docs_of(spark), tokenizer_file("word_bpe_49k.json")
    rows = packing.pack_documents(docs, spec, packing.Capacity(tokens=256)).collect()
    encoder = WordCachedTokenizer(spec)
    whole = {r.doc_id: encoder.ids([r.text])[0] + bytes(4) for r in docs.collect()}
    assert sum(r.length for r in rows) * 4 == sum(map(len, whole.values()))
    for r in rows:
        assert zlib.crc32(whole[r.doc_id][4 * r.start:4 * (r.start + r.length)]) == r.ids_crc32
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    first_fit = []
    for n in sorted((r.length for r in rows), reverse=True):
        at = next((i for i, filled in enumerate(first_fit) if filled + n <= 256), None)
        if at is None:
            first_fit.append(n)
        else:
            first_fit[at] += n
    assert max(sequences.values()) <= 256 and len(sequences) <= len(first_fit)


def test_packed_sequences_hold_the_tokens_of_every_document(spark):
    docs, spec = docs_of(spark), tokenizer_file("word_bpe_49k.json")
    rows = sorted(packing.pack_documents(docs, spec, packing.Capacity(tokens=256)).collect(), key=lambda r: r.offset)
    sequences = {}
    for r in rows:
        sequences[r.sequence_id] = sequences.get(r.sequence_id, b"") + r.ids
    whole = {}
    for r in sorted(rows, key=lambda r: r.start):
        whole[r.doc_id] = whole.get(r.doc_id, b"") + sequences[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)]
    tokens = WordCachedTokenizer(spec).tokenizer
    want = {r.doc_id: tokens.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect()}
    assert {doc: np.frombuffer(ids, "<u4").tolist() for doc, ids in whole.items()} == want


@pytest.mark.parametrize("rule", ["residual", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    bins, _ = packing.best_fit(lengths, packing.Capacity(150, documents=3, attention=11_000, rule=rule))
    assert np.bincount(bins, lengths).max() <= 150 and np.bincount(bins).max() <= 3
    assert np.bincount(bins, lengths ** 2).max() <= 11_000


def test_sharding_moves_rows_only_into_the_new_shard_and_slots_are_gapless(spark):
    rows = sharding.shard_documents(docs_of(spark), sharding.HashTree.even(24)).collect()
    assert all(r.grown_shard in (r.shard, 24) for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_a_changed_weight_moves_rows_only_in_or_out_of_its_subtree(spark):
    tree = sharding.HashTree.even(24)
    heavier = sharding.HashTree((((sharding.Shard(0, 3.0), *tree.regions[0][0][1:]), *tree.regions[0][1:]), *tree.regions[1:]))
    keys = spark.range(20_000)
    both = sharding.place(sharding.place(keys, F.col("id"), tree, "old"), F.col("id"), heavier, "new").collect()
    moved = [(r.old, r.new) for r in both if r.old != r.new]
    region = {s.number: i for i, r in enumerate(tree.regions) for rack in r for s in rack}
    assert moved and all(region[new] == 0 for _, new in moved)
    assert abs(sum(r.new == 0 for r in both) / len(both) - 3 / 26) < 0.01


def test_mix_meets_targets_and_never_exceeds_its_limits(spark):
    docs = docs_of(spark)
    rows = mixing.mix_sources(docs).collect()
    total = sum(r.size for r in rows)
    by_source = {}
    for r in rows:
        assert r.taken <= 2 * r.size and r.target <= 2 * r.source_size + 1e-6
        size, target, taken = by_source.get(r.source_size, (0, r.target, 0))
        by_source[r.source_size] = size + r.size, target, taken + r.taken
    assert abs(sum(t for _, t, _ in by_source.values()) - 1.5 * total) < 1e-6 * total
    assert all(abs(taken - target) <= 5000 for _, target, taken in by_source.values())
    assert mixing.mixed_documents(docs).count() == sum(r.taken // r.size for r in rows if r.size) + sum(
        1 for _ in mixing.mixed_documents(docs).where("coalesce(trim(text), '') = ''").collect())


def test_targets_equal_repeated_resharing(spark):
    sizes = {"a": 10, "b": 500, "c": 30, "d": 4, None: 60}
    df = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    left, free, want = 1.5 * sum(sizes.values()), set(sizes), {}
    while over := [s for s in free if left * weight[s] / sum(weight[x] for x in free) > 2 * sizes[s]]:
        for s in over:
            want[s] = 2 * sizes[s]
        free -= set(over)
        left = 1.5 * sum(sizes.values()) - sum(want.values())
    want |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    assert got == pytest.approx(want)


def test_nearest_equal_brute_force_with_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 8)).round(1)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1100, [0.0] * 8), (1200, [float("nan")] * 8), (1300, [None] + [1.0] * 7), (1400, [float("inf")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 100 == 0, k=5, per_shard=150, per_block=3)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 700, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        assert got.pop(q) == np.lexsort((np.arange(700), distance))[:5].tolist()
    assert not got


@pytest.mark.parametrize("dims, scale", [(2, 1.0), (16, 1e-6), (16, 1e9)])
def test_tree_finds_the_nearest_among_many_copies(dims, scale):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(1500, dims)) * scale
    vectors[200:900] = vectors[3]
    vectors[900:1000] = vectors[3] * (1 + 1e-12)  # nearer than a matrix product can tell
    own = np.arange(0, 1500, 25)
    ids, distances = neighbours.VantagePointTree(np.arange(1500), vectors).search(vectors[own], own, 7)
    for q, found, score in zip(own, ids, distances):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        expected = np.lexsort((np.arange(1500), distance))[:7]
        assert found.tolist() == expected.tolist() and np.allclose(score, distance[expected], rtol=1e-12, atol=0)


def test_neighbours_keep_rows_apart_that_share_an_id_or_have_none(spark):
    far = 2 ** 60
    rows = [(5, [0.0, 1.0]), (5, [0.0, 2.0]), (None, [0.0, 1.0]), (far + 1, [0.0, 4.0]), (far + 3, [9.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((r.query_id, r.score, r.rank, r.vec_id or -1) for r in neighbours.nearest(df, F.col("vec_id") == 5, k=3, per_shard=2).collect())
    assert got == sorted([(5, 0.0, 1, -1), (5, 1.0, 2, 5), (5, 3.0, 3, far + 1), (5, 1.0, 1, 5), (5, 1.0, 2, -1), (5, 2.0, 3, far + 1)])
    assert neighbours.nearest(df, F.col("vec_id") == 5, k=3, per_shard=2).count() == 6  # no column is needed, and none may be lost


def test_added_columns_may_have_names_that_documents_use(spark, scratch):
    docs = docs_of(spark).selectExpr("*", *[f"'own' as {c}" for c in ("target", "source_size", "_hash", "_times", "_copies", "digest", "_digest", "_size")])
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {r.target for r in mixed.collect()} == {"own"}
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), f"{scratch}/cache")
    assert {r._digest for r in counted.collect()} == {"own"}


def test_fingerprints_ignore_order_and_follow_edits(spark):
    a, b, c = fingerprints.fingerprint(["one\ntwo\nthree", "three\none\ntwo", "one\ntwo"])
    assert (a == b).all() and (a - c == fingerprints.fingerprint(["three"])[0]).all()
    docs = docs_of(spark)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(docs, per_part=3000).collect()}
    for i, text in texts.items():
        after = fingerprints.edited(text, texts[i - 1] if i else texts[max(texts)])
        assert rows[i].edited_sha256 == hashlib.sha256(after.encode()).hexdigest() and rows[i].n_chars == len(text)


@pytest.mark.parametrize("kind", ["words", "no spaces", "one word", "one character", "one sentence"])
def test_fingerprints_follow_edits_within_a_line(kind):
    rng = random.Random(8)
    text, other = ("".join(rng.choice("abcdefgh  ") for _ in range(6000)) for _ in range(2))
    text = {"words": text, "no spaces": text.replace(" ", "é"), "one word": "again " * 1000, "one character": "x" * 6000,
            "one sentence": "It is so. " * 600}[kind]
    changes = [fingerprints.edited(text, other), text[:3000] + other[:50] + text[3000:], other[:50] + text, other]
    own, *after = fingerprints.fingerprint([text, *changes])
    likeness = fingerprints.likeness(np.stack([own] * 4), np.stack(after))
    assert 0.4 < likeness[0] < 0.9 and likeness[1] > 0.8 and likeness[2] > 0.8 and likeness[3] < 0.4
    assert (fingerprints.fingerprint([f"{other}\n{text}"])[0] == own + after[3]).all()


def test_quality_is_learned_on_some_documents_and_holds_on_others(spark):
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choice("abcdefg") for _ in range(4)) + rng.choice(["$$$", "%%%"]) * (i % 3 == 0) for _ in range(40)) for i in range(600)]
    docs = docs_of(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    model = quality.fit(docs, labels)
    rows = quality.score_documents(docs, model).where(quality.held_out()).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 != 0) for r in rows]) > 0.95
    empty = quality.score_documents(docs_of(spark, [None, ""]), model).collect()
    assert len(empty) == 2 and all(0 <= r.score <= 1 for r in empty)
    assert quality.fit(docs, labels.limit(0)).score([b"x"]) == pytest.approx([0.5])


def test_empty_tables_give_empty_results(spark, scratch):
    docs, spec = docs_of(spark).limit(0), tokenizer_file("word_bpe_49k.json")
    assert packing.pack_documents(docs, spec).count() == 0
    assert sharding.shard_documents(docs, sharding.HashTree.even(5)).count() == 0
    assert mixing.mix_sources(docs).count() == fingerprints.compare_with_next(docs).count() == 0
    assert token_counts.count_tokens(docs, spec, f"{scratch}/none").count() == 0
