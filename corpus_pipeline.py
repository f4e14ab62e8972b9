"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is written as Parquet
and read again for the next one, so a lost executor or a restart costs one stage at most. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm import jaccard, mixing, packing, quality, suffix_dedup
from panelmart.llm.queries import GOOD
from panelmart.llm.tokens import tokenizer_file
from panelmart.session import stash


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones among them, does not reject."""
    model = quality.fit(docs, spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet"))
    name = next(n for i in range(len(docs.columns) + 1) if (n := f"quality_{i}") not in docs.columns)
    return quality.score_documents(docs, model, name=name).where(F.col(name) >= GOOD).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group linked by 80 % common 5-word sequences."""
    return jaccard.one_of_similar(docs, jaccard.Similarity(n=5, percent=80))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without the strings of 200 bytes that a document with a smaller id has too."""
    cut = suffix_dedup.drop_repeated_bytes(docs, 200)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The tokens of every piece of a document, and its place in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages on the folder's documents."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
