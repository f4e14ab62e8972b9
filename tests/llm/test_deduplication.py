"""Repeat removal and similarity joins against brute force, over small rows made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pytest

from panelmart.llm import fm_index, jaccard, suffix_dedup
from panelmart.llm.components import components
from panelmart.llm.recurrence import identified, merged, restored_rows, squeezed_rows, with_spans
from panelmart.llm.suffix_sorting import BucketQueue, sorted_suffixes

ROWS = "doc_id long, text string, doc string, shard int"


def made_up(seed, n=50):
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(["ab", "c", "de", "ü", "F\tg", "\n"]) for _ in range(rng.randint(0, 50))) for _ in range(n)]
    odd = [None, "", "   ", texts[0], texts[0], "same " * 40, "x" * 300, "one"]
    return [(i, t, "clash", i) for i, t in enumerate(texts + odd)]


def covered(rows, length, words):
    seen = defaultdict(list)
    split = {i: ((t or "").encode().split() if words else (t or "").encode()) for i, t, *_ in rows}
    for i, s in split.items():
        for a in range(len(s) - length + 1):
            seen[tuple(s[a:a + length])].append(i)
    out = {}
    for i, s in split.items():
        out[i] = set()
        for a in range(len(s) - length + 1):
            places = seen[tuple(s[a:a + length])]
            if min(places) < i if words else len(places) > 1:
                out[i].update(range(a, a + length))
    return out


@pytest.mark.parametrize("find, length, words", [(suffix_dedup.repeated_bytes, 20, False), (fm_index.repeated_words, 5, True)])
def test_repeats_equal_brute_force(spark, find, length, words):
    rows = made_up(1)
    docs = spark.createDataFrame(rows, ROWS)
    got = defaultdict(set)
    for r in with_spans(identified(docs, "doc_id", "text"), find(docs, length)).collect():
        for a, b in merged(bytes(r.text), r.checks, r.starts, r.stops):
            got[r.doc].update(range(a, b))
    assert {i: got[i] for i, *_ in rows} == covered(rows, length, words)


def test_texts_are_exchanged_once_to_find_and_to_cut_repeats(spark):
    docs = spark.createDataFrame(made_up(2), ROWS)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = with_spans(identified(docs, "doc_id", "text"), fm_index.repeated_words(docs, 5))
        assert len(found.collect()) == docs.count()
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_exchanged_rows_are_small_and_come_back_as_they_were():
    rng = np.random.default_rng(3)
    rows = np.stack([rng.integers(-2 ** 63, 2 ** 63 - 1, 5000), np.repeat(np.arange(100), 50), np.arange(5000) << 31], 1)
    parts = [squeezed_rows(rows[:2000]), squeezed_rows(rows[:0]), squeezed_rows(rows[2000:])]
    assert (restored_rows(parts) == rows).all() and restored_rows([b""]).shape == (0, 3)
    assert sum(map(len, parts)) < rows.nbytes / 2


def test_long_words_of_two_letters_stay_apart(spark):
    # The two words swap letters by the parity of ones in the place: sums of powers modulo 2^64 can't tell them apart.
    one, other = ("".join(letters[bin(i).count("1") % 2] for i in range(2048)) for letters in ("ab", "ba"))
    docs = spark.createDataFrame([(1, f"a b {one} c d", "", 0), (2, f"a b {other} c d", "", 0)], ROWS)
    assert fm_index.repeated_words(docs, 3).count() == 0
    assert {r.component_id for r in jaccard.similar_components(docs, jaccard.Similarity(n=5, percent=80)).collect()} == {1, 2}


def test_no_repeats_in_an_empty_table(spark):
    docs = spark.createDataFrame([], ROWS)
    assert suffix_dedup.repeated_bytes(docs).count() == fm_index.repeated_words(docs).count() == 0
    assert suffix_dedup.drop_repeated_bytes(docs).columns == docs.columns
    assert jaccard.similar_components(docs).count() == 0


def test_dropping_repeats_keeps_the_first_document_and_whole_characters(spark):
    passage = "é" * 30
    docs = spark.createDataFrame([(2, f"b{passage}c", "x", 1), (1, f"a{passage}", "y", 2), (3, None, None, None)], ROWS)
    got = {r.doc_id: (r.text, r.doc) for r in suffix_dedup.drop_repeated_bytes(docs, 40).collect()}
    assert got == {1: (f"a{passage}", "y"), 2: ("bc", "x"), 3: (None, None)}


def test_suffixes_are_sorted_with_their_common_prefixes():
    rng = np.random.default_rng(5)
    for i in range(200):
        text = rng.integers(1, rng.choice([2, 3, 200]), rng.integers(1, 70)).astype(np.uint8)
        text = np.tile(text[:6], 9) if i % 4 == 0 else text
        data, cap = text.tobytes(), int(rng.choice([8, 20, 64]))
        order, common = sorted_suffixes(text, cap)
        assert sorted(order.tolist()) == list(range(len(data)))
        for k in range(1, len(order)):
            a, b = data[order[k - 1]:], data[order[k]:]
            n = next((n for n in range(min(len(a), len(b), cap)) if a[n] != b[n]), min(len(a), len(b), cap))
            assert common[k] == n and (n == cap or a > b)


def test_queue_gives_back_in_order_what_it_put_on_disk():
    queue = BucketQueue(most=100)
    for i in range(20):
        queue.put(7, np.arange(i, i + 5), np.full(5, i, np.uint16))
    out = []
    while parts := queue.take(7, most=12):
        out += [p for positions, _ in parts for p in positions.tolist()]
    assert out == [x for i in range(20) for x in range(i, i + 5)]


def similar_by_brute_force(rows, n, percent):
    sets = {}
    for i, t, *_ in rows:
        words = "".join(c.lower() if c.isascii() else c for c in t or "").encode().split()
        sets[i] = {tuple(words[a:a + n]) for a in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("n, percent, per_task", [(3, 90, 4096), (2, 70, 10)])
def test_similar_groups_equal_brute_force(spark, n, percent, per_task):
    rng = random.Random(3)
    base = [[rng.choice("abcdeFGH") + rng.choice("xyz") for _ in range(rng.randint(1, 60))] for _ in range(15)]
    rows = [(i, " ".join(w if rng.random() > 0.03 else "edit" for w in rng.choice(base)), "clash", 0) for i in range(90)]
    rows += [(100, None, "", 1), (101, "", "", 1), (102, "Aa", "", 1), (103, "aA", "", 1)]
    found = jaccard.similar_components(spark.createDataFrame(rows, ROWS), jaccard.Similarity(n, percent), per_task=per_task)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == similar_by_brute_force(rows, n, percent)


def test_only_sets_with_few_shingles_of_their_own_are_candidates(spark):
    words = [f"w{i}" for i in range(200)]
    near = " ".join(words[:198] + ["other", "end"])
    own = " ".join(words[:60] + [f"own{i}" for i in range(140)])  # shares a long passage, but no more
    docs = spark.createDataFrame([(1, " ".join(words)), (2, near), (3, own), (4, None), (5, own + " x")], "doc_id long, text string")
    for most_rows in (1, 2_000_000):  # every document counted by itself, and all of a task together
        found = jaccard.measured_sets(identified(docs.where("doc_id < 5"), "doc_id", "text"), jaccard.Similarity(3, 80), 3, most_rows)
        assert {r.doc: (r.n_shingles, r.candidate) for r in found.collect()} == {1: (198, True), 2: (198, True), 3: (198, False), 4: (0, False)}
    found = jaccard.measured_sets(identified(docs, "doc_id", "text"), jaccard.Similarity(3, 80), 3)
    assert {r.doc for r in found.where("candidate").collect()} == {1, 2, 3, 5}


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(8)
    for percent in (80, 90):
        for size in (3, 9, 10, 12, 40, 150, 700):
            a = rng.integers(0, 2 ** 63, size, dtype=np.uint64)
            for fewer in range(size * (100 - percent) // 100 + 1):
                assert np.isin(jaccard.signatures(a[fewer:], percent), jaccard.signatures(a, percent)).any()


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_one_row_of_similar_documents_stays_whatever_their_ids(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(None, a), (4, a + " more"), (7, a), (7, a), (3, b), (3, b), (3, c), (None, c), (None, None), (9, ""), (9, "")]
    similar = jaccard.Similarity(n=5, percent=80)
    kept = lambda rows: sorted(map(tuple, jaccard.one_of_similar(spark.createDataFrame(rows, "doc_id long, text string"), similar).collect()), key=str)
    assert kept(rows) == sorted([(4, a + " more"), (3, b), (3, c), (None, None), (9, ""), (9, "")], key=str)
    assert kept([(2, a), (1, a), (5, b)]) == [(1, a), (5, b)]


def test_lists_that_grow_with_the_documents_are_not_broadcast(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    docs = spark.createDataFrame([(1, a), (2, a + " more"), (3, b), (4, b)], "doc_id long, text string")

    def run(df):
        rows = sorted(map(tuple, df.collect()))
        return rows, "Broadcast" in df._jdf.queryExecution().executedPlan().toString()

    rows, broadcast = run(jaccard.similar_components(docs).select("doc_id", "component_id"))
    assert rows == [(1, 1), (2, 1), (3, 3), (4, 3)] and not broadcast
    for most, expected in ((0, False), (2, True)):
        assert run(jaccard.one_of_similar(docs, most_broadcast=most)) == ([(1, a), (3, b)], expected)
