"""Small helpers the training-data operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Separators of words: space and the five ASCII control characters from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_bytes(text="text"):
    """A text column as UTF-8 bytes, a null text as none."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def total_bytes(docs: DataFrame, text: str = "text") -> int:
    """UTF-8 bytes of all texts: one aggregate over the table, from which operators size their shards."""
    return docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]


def shards_for(amount: int, per_shard: int, least: int = 1) -> int:
    """How many shards of about ``per_shard`` hold ``amount``; grows with the input, so a shard never does."""
    return max(least, -(-int(amount) // per_shard))


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, pa.Table]]:
    """Runs of equal ``key`` in a stream of record batches sorted by it, each as one table."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        keys = batch.column(key).to_pylist()
        start = 0
        for i, k in enumerate(keys):
            if k != current or (not held and i == start):
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield current, pa.Table.from_batches(held)
                held, start, current = [], i, k
        if len(keys) > start:
            held.append(batch.slice(start))
    if held:
        yield current, pa.Table.from_batches(held)
