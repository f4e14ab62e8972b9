"""Token counts of whole texts, each distinct text encoded once and remembered in a cache table."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.common import text_bytes
from panelmart.llm.tokens import TokenCounter, slices
from panelmart.session import stash

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"


def read_cache(spark: SparkSession, path: str, version: str) -> DataFrame:
    """Counts stored for one tokenizer version, one row per content digest; no rows where no cache is yet."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs at once may store a digest twice, with equal counts.
    return stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text") -> DataFrame:
    """The rows of ``docs`` without their text, with ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the content of a tokenizer file; its digest is the version under which
    counts are kept. ``cache`` is a Parquet folder that all executors reach. Texts are
    compared by their SHA-256; only digests missing from the cache are encoded, each once,
    and appended to it, so a rerun or a corpus that overlaps an earlier one encodes only news.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows stay repeated. Columns of
    ``docs`` named like an added one are replaced. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(tokenizer.encode("utf-8")).hexdigest()
    digest = F.sha2(text_bytes(text), 256)
    known = read_cache(spark, cache, version)
    texts = docs.select(digest.alias("digest"), F.coalesce(text, F.lit("")).alias("text"))
    # Grouped before the join, so first() is combined before any shuffle and copies of one text travel once per task.
    missing = texts.groupBy("digest").agg(F.first("text").alias("text")).join(known.select("digest"), "digest", "left_anti")

    def encode(batches):
        counter = TokenCounter(tokenizer)
        for batch in batches:
            counts = [n for part in slices(batch.column("text").to_pylist()) for n in counter.count(part)]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    (missing.mapInArrow(encode, "digest string, n_tokens long")
     .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache))
    kept = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens")]
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), digest.alias("_digest"))
    # Stored, so that only scans stand below the join and Spark can split the rows of a frequent text over tasks.
    counts = stash(read_cache(spark, cache, version).withColumnRenamed("digest", "_digest"), "token-counts")
    return sized.join(counts, "_digest").select("_row.*", "n_bytes", "n_tokens")
