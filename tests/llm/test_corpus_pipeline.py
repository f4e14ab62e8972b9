"""The whole pipeline over a small corpus made up for the test, with odd rows and columns named like its own."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def corpus(rng):
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n)) + "."
    rows = [prose(rng.randint(30, 120)) for _ in range(150)]
    junk = [" ".join(w + "$$$" for w in prose(40).split()) for _ in range(60)]
    passage = prose(60)
    odd = [None, "", " \n", rows[0], rows[0], f"{rows[1]} more", f"{prose(50)} {passage}", f"{prose(50)} {passage}"]
    return [(i, t, "en", ["s", None, "t"][i % 3], len(t or "")) for i, t in enumerate(rows + junk + odd)]


@pytest.mark.parametrize("n_rows", [None, 0])
def test_pipeline_packs_what_its_stages_keep(spark, scratch, n_rows):
    rows = corpus(random.Random(4))[:n_rows]
    docs = spark.createDataFrame(rows + rows[:1] + [(None, "No number here.", None, None, None)] * bool(rows), COLUMNS)
    docs = docs.selectExpr("*", *[f"'own' as {c}" for c in ("target", "source_size", "quality_0", "_score", "component_id")])
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int("$$$" not in (t or "$$$"))) for i, t, *_ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    lengths = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert all(r.n <= 2048 for r in lengths)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    if not rows:
        assert not kept
        return
    clean, junk = set(range(150)), set(range(150, 210))
    assert len(kept & junk) <= 3 and len(kept & clean) >= 60
    assert not kept & {213, 214}  # copies of the first text


def test_every_stage_but_the_last_returns_the_columns_of_documents(spark, scratch):
    docs = spark.createDataFrame(corpus(random.Random(5)), COLUMNS).withColumn("target", F.lit("own"))
    spark.createDataFrame([(i, int(i < 150)) for i in range(210)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
