"""Finds byte strings that occur more than once, from suffix arrays sorted per shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.llm.recurrence import Windows, identified, merged, recurring_spans, with_spans
from panelmart.llm.suffix_sorting import sorted_suffixes
from panelmart.session import stash


def recurring_windows(windows: Windows, texts: list[bytes], smallest: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Which windows of the texts occur at a second place: those whose neighbour in the sorted suffixes agrees for a window's length."""
    length = windows.length
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)  # a byte that UTF-8 never has
    order, common = sorted_suffixes(data, length)
    alike = np.flatnonzero(common >= length)
    again = np.zeros(len(data), bool)
    again[order[alike]] = again[order[alike - 1]] = True
    size = np.array([len(t) for t in texts])
    count = size - length + 1
    start = np.cumsum(size + 1) - size - 1
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(start, count)
    return again[place] | np.repeat(shared, count)


def repeated_bytes(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, check, start, stop): all bytes covered by a string of ``length`` bytes that starts anywhere else too.

    Texts are their UTF-8 bytes, and no string reaches across documents. The same document counts
    as elsewhere, and so do rows that repeat with the same id and text. Spans may overlap.
    """
    return recurring_spans(identified(docs, doc_id, text), Windows(length, 32 if length >= 64 else 4, words=False), recurring_windows, across=False)


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    out, at = [], 0
    for a, b in spans:
        out.append(text[at:a])
        at = b
    return b"".join([*out, text[at:]])


def whole_characters(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans, shrunk where they would cut a character in two."""
    out = []
    for a, b in spans:
        while a < b and text[a] & 0xC0 == 0x80:
            a += 1
        while a < b < len(text) and text[b] & 0xC0 == 0x80:
            b -= 1
        if a < b:
            out.append((a, b))
    return out


def drop_repeated_bytes(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the strings that :func:`repeated_bytes` finds, except for one document of each that keeps its text.

    Of the documents that hold a repeated string, only those with the smallest id keep it; a string
    repeated within that document stays as well. Characters stay whole. All rows and columns remain,
    whatever their names, and a null text stays null.
    """
    windows = Windows(length, 32 if length >= 64 else 4, words=False)
    inner = identified(docs, doc_id, text)
    spans = recurring_spans(inner, windows, _earlier_windows, across=True)
    names = docs.columns
    keyed = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)],
                        F.coalesce(F.col(doc_id).cast("long"), F.lit(-2 ** 63)).alias("doc"))
    joined = with_spans(keyed, stash(spans, "spans")).select(*[f"c{i}" for i in range(len(names))], "checks", "starts", "stops")
    at = names.index(text)

    def cut(batches):
        for batch in batches:
            out = []
            for value, *found in zip(batch.column(at).to_pylist(), *(batch.column(c).to_pylist() for c in ("checks", "starts", "stops"))):
                if value and found[0]:
                    data = value.encode("utf-8")
                    value = without_spans(data, whole_characters(data, merged(data, *found))).decode("utf-8")
                out.append(value)
            columns = batch.columns[:len(names)]
            columns[at] = pa.array(out, pa.string())
            yield pa.RecordBatch.from_arrays(columns, [f"c{i}" for i in range(len(names))])

    schema = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(docs.schema))
    return joined.mapInArrow(cut, schema).toDF(*names)


def _earlier_windows(windows: Windows, texts: list[bytes], smallest: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Which windows of each text also occur in one whose smallest document is smaller."""
    length = windows.length
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    order, common = sorted_suffixes(data, length)
    size = np.array([len(t) for t in texts])
    owner = np.repeat(smallest, size + 1)
    group = np.flatnonzero(common < length)  # where the next string of this length begins
    least = np.minimum.reduceat(owner[order], group)
    first = np.empty(len(data), np.int64)
    first[order] = np.repeat(least, np.diff(np.append(group, len(order))))
    count = size - length + 1
    start = np.cumsum(size + 1) - size - 1
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(start, count)
    return first[place] < np.repeat(smallest, count)
