"""Nearest spine labels against comparing every name with every label; all names are made up."""

import random

import pytest

from panelmart.operators.resolve import suggest_matches

RESOLUTION = "source_name string, match_key string, tier string"
SPINE = "line_no bigint, iso3 string, country_name string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def word(rng, letters, most):
    return "".join(rng.choice(letters) for _ in range(rng.randint(1, most)))


@pytest.mark.parametrize("seed, n_labels, letters, most", [(1, 200, "abcd", 9), (2, 300, "abcdefghijklmnopqrst", 25), (3, 2, "ab", 6)])
def test_suggestions_equal_comparing_all_pairs(spark, seed, n_labels, letters, most):
    rng = random.Random(seed)
    labels = sorted({word(rng, letters, most) for _ in range(n_labels)})
    near = ["".join(c for c in rng.choice(labels) if rng.random() > 0.1) + rng.choice(["", "x"]) for _ in range(60)]
    keys = [k for k in near + [word(rng, letters, most) for _ in range(40)] + ["z", "zz" * 20, near[0]] if k]
    names = [(f"name {i}", key, "unresolved") for i, key in enumerate(keys)]
    others = [("found", labels[0], "exact"), ("blank", "", "unresolved"), (None, None, "unresolved")]
    spine = spark.createDataFrame([(i, f"C{i}", label) for i, label in enumerate(labels)], SPINE)
    found = suggest_matches(spark.createDataFrame(names + others, RESOLUTION), spine)
    expected = set()
    for name, key, _ in names:
        for rank, (distance, label) in enumerate(sorted((edits(key, label), label) for label in labels)[:3], 1):
            expected.add((name, rank, label, f"C{labels.index(label)}", distance))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_no_suggestions_without_labels(spark):
    names = spark.createDataFrame([("a", "a", "unresolved")], RESOLUTION)
    found = suggest_matches(names, spark.createDataFrame([], SPINE))
    assert found.count() == 0
    assert found.dtypes == suggest_matches(names, spark.createDataFrame([(1, "AAA", "b")], SPINE)).dtypes
