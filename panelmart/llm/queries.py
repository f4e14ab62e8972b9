"""The training-data operators applied to whole tables of a folder, with production settings.

Each function takes ``(spark, source_dir)``, where the folder holds ``documents`` (doc_id, text,
source), ``labels`` (doc_id, quality) and ``embeddings`` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm import (alignment, fingerprints, fm_index, jaccard, line_rules, mixing, neighbours, packing, quality, sharding,
                           suffix_dedup, token_counts)
from panelmart.llm.recurrence import identified, merged, with_spans
from panelmart.llm.tokens import tokenizer_file
from panelmart.session import checkpoint_dir

#: The probability of good quality from which a document is kept.
GOOD = 0.3


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's probability of good quality, and whether it was kept from training."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = quality.fit(docs, _table(spark, source_dir, "labels"))
    return quality.score_documents(docs, model).select(
        "doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def _without(docs: DataFrame, spans: DataFrame, words: bool) -> DataFrame:
    """What is left of every document: symbols, symbols removed, runs removed, and the rest's SHA-256."""
    joined = with_spans(identified(docs, "doc_id", "text"), spans)

    def digest(batches):
        for batch in batches:
            rows = []
            for text, *found in zip(*(batch.column(c).to_pylist() for c in ("text", "checks", "starts", "stops"))):
                cut = merged(text, *found)
                symbols = text.split() if words else text
                kept, at = [], 0
                for a, b in cut:
                    kept.append(symbols[at:a])
                    at = b
                kept.append(symbols[at:])
                left = b" ".join(w for part in kept for w in part) if words else b"".join(kept)
                rows.append((len(symbols), sum(b - a for a, b in cut), len(cut), hashlib.sha256(left).hexdigest()))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), (*[pa.int64()] * 3, pa.string()))] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", "n", "n_removed", "n_spans", "kept_sha256"])

    found = joined.mapInArrow(digest, "doc long, n long, n_removed long, n_spans long, kept_sha256 string")
    return found.withColumn("doc_id", F.when(F.col("doc") != -2 ** 63, F.col("doc")))


def repeated_word_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the 13-word windows that an earlier document has too."""
    docs = _table(spark, source_dir, "documents")
    return _without(docs, fm_index.repeated_words(docs, 13), words=True).select(
        "doc_id", F.col("n").alias("n_words"), "n_removed", "kept_sha256")


def repeated_byte_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that occur anywhere else."""
    docs = _table(spark, source_dir, "documents")
    return _without(docs, suffix_dedup.repeated_bytes(docs, 200), words=False).select(
        "doc_id", F.col("n").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def shard_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard if there were one more."""
    return sharding.shard_documents(_table(spark, source_dir, "documents"), sharding.HashTree.even(24))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one, found exactly."""
    return neighbours.nearest(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's tokens, and whether they exceed 512. The cache is new, so each distinct text is encoded in this run."""
    cache = f"{checkpoint_dir(spark).rstrip('/')}/token-counts-{uuid.uuid4().hex}"
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), cache).withColumn("over_limit", F.col("n_tokens") > 512)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by links of at least 90 % common 3-word sequences."""
    return jaccard.similar_components(_table(spark, source_dir, "documents"), jaccard.Similarity(n=3, percent=90))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document a mix of one and a half times the corpus takes, with sources weighing 5, 2 and 1 in turn."""
    return mixing.mix_sources(_table(spark, source_dir, "documents"))


def edit_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and their likeness."""
    return fingerprints.compare_with_next(_table(spark, source_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary cut every document, and how common the links between their tokens are."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = alignment.align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), alignment.model_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def cleaned_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the line rules measured in every document, and whether to keep it."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return line_rules.clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
