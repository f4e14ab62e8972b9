"""Finds where long strings of bytes or words recur, over documents of any number.

A window of a given length contains a shorter gram with the smallest hash, its anchor. Equal
windows have equal anchors, so consecutive windows with one anchor form a segment that is sent
to the anchor's shard, where all equal windows meet. Segments whose anchor is nowhere else stay
at home: a first exchange of anchors alone (a few bytes for every hundred of text) finds those.
A shard then gets its segments' text and an index of it tells which windows recur.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.llm.common import shards_for, total_bytes

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Most windows in one segment, and the bits that hold a segment's windows and its text's checksum.
LONGEST, COUNT_BITS, CHECK_BITS = 1024, 11, 20


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each 64-bit value."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end: runs of bytes other than space and the controls from tab to carriage return."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: the sum of a random-like number for each byte at its place in the word.

    Sums of powers would do for short words only: modulo 2^64, some long words of two letters cancel out in them.
    """
    first = np.zeros(len(data), np.int64)
    first[starts] = starts
    place = (np.arange(len(data)) - np.maximum.accumulate(first)).view(np.uint64)
    numbers = mixed(mixed(_BYTE_VALUES[data] + place * _ODD))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(numbers, dtype=np.uint64)])
    return mixed(sums[ends] - sums[starts])


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` symbols, which are words or bytes, anchored on grams of ``gram`` symbols (a power of two)."""

    length: int
    gram: int
    words: bool

    def symbols(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the symbols, and where each starts and ends."""
        if self.words:
            starts, ends = word_bounds(data)
            return word_hashes(data, starts, ends), starts, ends
        at = np.arange(len(data))
        return _BYTE_VALUES[data], at, at + 1

    def segments(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Of all segments of the texts: anchor, number of the text, first window, number of windows, and
        whether the anchor is in it twice, as in a segment that repeats itself."""
        data = np.frombuffer(b"\n".join(texts), np.uint8)
        hashes, starts, _ = self.symbols(data)
        if len(hashes) < self.length:
            return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3, np.zeros(0, bool))
        text_starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        text_ends = text_starts + np.array([len(t) for t in texts])
        # Between texts lies one byte that is no word, but is a symbol where bytes are.
        first = np.searchsorted(starts, text_starts)
        last = np.searchsorted(starts, text_ends)
        grams, step, factor = hashes, 1, int(_ODD)
        while step < self.gram:
            grams = grams[:-step] * np.uint64(factor) + grams[step:]
            step, factor = step * 2, factor * factor % 2 ** 64
        grams = mixed(grams)
        least, width, wanted = grams, 1, self.length - self.gram + 1
        while width * 2 <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < wanted:
            least = np.minimum(least[:len(least) - (wanted - width)], least[wanted - width:])
        of = np.repeat(np.arange(len(texts)), np.maximum(last - first, 0))
        begin = np.zeros(len(least) + 1, bool)
        begin[0] = begin[-1] = True
        begin[1:-1] = least[1:] != least[:-1]
        begin[first[first < len(least)]] = True
        ends = last - self.length + 1  # the first window that would leave its text
        begin[ends[(ends > 0) & (ends < len(least))]] = True
        at = np.flatnonzero(begin)
        size = np.diff(at)
        if (size > LONGEST).any():
            extra = [np.arange(a, a + s, LONGEST) for a, s in zip(at[:-1][size > LONGEST], size[size > LONGEST])]
            at = np.unique(np.concatenate([at, *extra]))
            size = np.diff(at)
        at = at[:-1]
        if self.words:
            text = of[at]
        else:
            text = np.searchsorted(text_starts, at, side="right") - 1
        whole = at + self.length <= last[text]
        at, size, text = at[whole], size[whole], text[whole]
        key, inside = least[at], np.arange(wanted)
        leftmost = at + (grams[at[:, None] + inside] == key[:, None]).argmax(1)
        end = at + size + wanted - 2
        rightmost = end - (grams[end[:, None] - inside] == key[:, None]).argmax(1)
        return key, text, at - first[text], size, leftmost != rightmost


def packed(start: np.ndarray, count: np.ndarray, check: np.ndarray) -> np.ndarray:
    return (start.astype(np.int64) << (COUNT_BITS + CHECK_BITS)) | (count.astype(np.int64) << CHECK_BITS) | check


def unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, and checksum of the text, which tells rows with one id apart."""
    return place >> (COUNT_BITS + CHECK_BITS), (place >> CHECK_BITS) & (2 ** COUNT_BITS - 1), place & (2 ** CHECK_BITS - 1)


def checksum(text: bytes) -> int:
    return zlib.crc32(text) & (2 ** CHECK_BITS - 1)


def text_slices(ids: list, texts: list, most: int = 1_000_000):
    """Ids and texts in runs of about ``most`` bytes."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t) + 1
        if size >= most:
            yield ids[start:i + 1], texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield ids[start:], texts[start:]


def squeezed(data: bytes) -> bytes:
    """The data compressed for an exchange, after its length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True) if data else b""


def restored(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True) if data else b""


def squeezed_rows(rows: np.ndarray) -> bytes:
    """Rows of three 64-bit numbers, compressed. All first bytes go together, then all second ones: in rows ordered by document most repeat."""
    return squeezed(np.ascontiguousarray(rows).view(np.uint8).T.tobytes())


def restored_rows(parts: list[bytes]) -> np.ndarray:
    """The rows of all parts, one part after the other."""
    rows = [np.ascontiguousarray(np.frombuffer(restored(p), np.uint8).reshape(24, -1).T).view(np.int64) for p in parts if p]
    return np.concatenate(rows) if rows else np.zeros((0, 3), np.int64)


def dealt(rows: np.ndarray, bucket: np.ndarray, buckets: int, to_bytes: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> list[bytes]:
    """The rows of each bucket as bytes, in the order given."""
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = rows[order]
    return [to_bytes(rows[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def groups_of(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal keys together, where each group starts in it, and each ordered row's group."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _recurs(rows: np.ndarray, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Whether the key of each row (key, document, place) has another row, or another document, and whether the row is its key's first."""
    again, first = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
    if not len(rows):
        return again, first
    order, starts, group = groups_of(rows[:, 0])
    if across:
        docs = rows[order, 1]
        several = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts)
    else:
        several = np.diff(np.append(starts, len(rows))) > 1
    again[order] = several[group]
    first[order[starts]] = True
    return again, first


def recurring_anchors(docs: DataFrame, windows: Windows, across: bool, buckets: int, most_rows: int = 1_500_000) -> DataFrame:
    """(key, doc, place) of all segments whose anchor recurs; ``docs`` has ``doc`` (long) and ``text`` (binary).

    Anchors travel in arrays, one per task and bucket. Those found twice within a task are settled there:
    one witness goes to the anchor's bucket and the rest anywhere, so a passage in a third of all
    documents burdens no bucket.
    """
    def find(batches):
        held, size = [], 0

        def flush():
            rows = np.concatenate(held)
            again, first = _recurs(rows, across)
            again |= (rows[:, 3] == 1) & (not across)
            first &= again
            rows = np.ascontiguousarray(rows[:, :3])
            bucket = (rows[:, 0].view(np.uint64) % np.uint64(buckets)).astype(np.int32)
            anywhere = (mixed(rows[again, 1].view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
            parts = [dealt(part, to, buckets, squeezed_rows) for part, to in (
                (rows[~again], bucket[~again]), (rows[first], bucket[first]), (rows[again], anywhere))]
            return pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), *[pa.array(p, pa.binary()) for p in parts]],
                                              ["bucket", "open", "witness", "settled"])

        for batch in batches:
            for ids, texts in text_slices(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                key, text, start, count, twice = windows.segments(texts)
                checks = np.array([checksum(t) for t in texts], np.int64)
                held.append(np.stack([key.view(np.int64), np.array(ids, np.int64)[text], packed(start, count, checks[text]), twice], 1))
                size += len(key)
                if size >= most_rows:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    def settle(table: pa.Table) -> pa.Table:
        waiting, witness, settled = (restored_rows(table.column(c).to_pylist()) for c in ("open", "witness", "settled"))
        tagged = np.concatenate([np.column_stack([waiting, np.ones(len(waiting), np.int64)]),
                                 np.column_stack([witness, np.zeros(len(witness), np.int64)])])
        again, _ = _recurs(tagged, across)
        found = np.concatenate([settled, tagged[again & (tagged[:, 3] == 1), :3]])
        return pa.table({c: pa.array(found[:, i]) for i, c in enumerate(("key", "doc", "place"))})

    return (docs.mapInArrow(find, "bucket int, open binary, witness binary, settled binary")
            .groupBy("bucket").applyInArrow(settle, "key long, doc long, place long"))


#: Tells, for texts of segments and the smallest document that has each, which of its windows recur: one flag
#: per window of every segment, in order. The last argument says which segments several places share.
Index = Callable[[Windows, list[bytes], np.ndarray, np.ndarray], np.ndarray]


def recurring_spans(docs: DataFrame, windows: Windows, index: Index, across: bool, per_bucket: int = 48_000_000,
                    per_shard: int = 11_000_000) -> DataFrame:
    """(doc, check, start, stop) of all symbols that a recurring window covers, as spans that may overlap.

    ``across``: only windows that a document with a smaller id has too. Otherwise all that start anywhere else.
    """
    size = total_bytes(docs)
    shards = shards_for(size, per_shard)
    anchors = recurring_anchors(docs, windows, across, shards_for(size, per_bucket))
    # One list per document, as long as the document at most.
    marks = anchors.groupBy("doc").agg(F.collect_list("key").alias("keys"), F.collect_list("place").alias("places"))

    def cut(batches):
        texts_of: list[dict[bytes, int]] = [{} for _ in range(shards)]
        owners: list[list] = [[] for _ in range(shards)]
        size = 0

        def flush():
            rows = [(s, squeezed(b"".join(t)), np.array([len(x) for x in t], np.int32).tobytes(), squeezed_rows(np.array(o, np.int64)))
                    for s, (t, o) in enumerate(zip(texts_of, owners)) if o]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))],
                                              ["shard", "texts", "lengths", "owners"])

        for batch in batches:
            for doc, text, keys, places in zip(*(batch.column(c) for c in ("doc", "text", "keys", "places"))):
                doc, text = doc.as_py(), text.as_py()
                keys, places = keys.values.to_numpy().view(np.uint64), places.values.to_numpy()
                start, count, check = unpacked(places)
                own = check == checksum(text)
                if not own.any():
                    continue
                start, count, places = start[own], count[own], places[own]
                if windows.words:
                    begins, ends = word_bounds(np.frombuffer(text, np.uint8))
                    begin, end = begins[start], ends[start + count + windows.length - 2]
                else:
                    begin, end = start, start + count + windows.length - 1
                for s, a, b, place in zip((keys[own] % np.uint64(shards)).tolist(), begin.tolist(), end.tolist(), places.tolist()):
                    part = text[a:b]
                    known = texts_of[s]
                    number = known.get(part)
                    if number is None:
                        number = known[part] = len(known)
                        size += len(part) + 100
                    owners[s].append((number, doc, place))
                    size += 100
                if size > 64_000_000:
                    yield flush()
                    texts_of, owners, size = [{} for _ in range(shards)], [[] for _ in range(shards)], 0
        if any(owners):
            yield flush()

    def look_up(table: pa.Table) -> pa.Table:
        known: dict[bytes, int] = {}
        numbers, places = [], []
        for texts, lengths, owned in zip(*(table.column(c).to_pylist() for c in ("texts", "lengths", "owners"))):
            texts, ends = restored(texts), np.cumsum(np.frombuffer(lengths, np.int32)).tolist()
            here = np.array([known.setdefault(texts[a:b], len(known)) for a, b in zip([0, *ends[:-1]], ends)])
            rows = restored_rows([owned])
            numbers.append(here[rows[:, 0]])
            places.append(rows[:, 1:])
        number, place = np.concatenate(numbers), np.concatenate(places)
        order = np.lexsort((place[:, 0], number))
        number, doc = number[order], place[order, 0]
        start, count, check = unpacked(place[order, 1])
        first = np.searchsorted(number, np.arange(len(known)))
        smallest = doc[first]
        shared = np.diff(np.append(first, len(number))) > 1
        flags = index(windows, list(known), smallest, shared)
        # Where each run of flagged windows lies in its segment.
        sizes = count[first]
        offset = np.concatenate([[0], np.cumsum(sizes)])
        edge = np.zeros(len(flags) + 1, bool)
        edge[offset[:-1]] = edge[-1] = True
        edge[1:-1] |= flags[1:] != flags[:-1]
        run = np.flatnonzero(edge)
        run, stop = run[:-1][flags[run[:-1]]], run[1:][flags[run[:-1]]]
        segment = np.searchsorted(offset, run, side="right") - 1
        begin, end = run - offset[segment], stop - offset[segment]
        # The runs hold for the segment's smallest document; a segment that a smaller one has too recurs whole.
        later = doc > smallest[number] if across else np.zeros(len(doc), bool)
        runs_of = np.searchsorted(segment, np.arange(len(known) + 1))
        each = np.where(later, 0, (runs_of[1:] - runs_of[:-1])[number])
        owner = np.repeat(np.arange(len(number)), each)
        which = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each) + runs_of[number[owner]]
        tail = windows.length - 1
        out = (np.append(doc[owner], doc[later]), np.append(check[owner], check[later]),
               np.append(start[owner] + begin[which], start[later]),
               np.append(start[owner] + end[which] + tail, start[later] + count[later] + tail))
        return pa.table({c: pa.array(v.astype(np.int64)) for c, v in zip(("doc", "check", "start", "stop"), out)})

    segments = docs.join(marks, "doc").mapInArrow(cut, "shard int, texts binary, lengths binary, owners binary")
    return segments.groupBy("shard").applyInArrow(look_up, "doc long, check long, start long, stop long")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with ``checks``, ``starts`` and ``stops``: the spans of all rows that share the row's id, or null.

    Where ``docs`` are the very columns that the spans were found in, Spark exchanges their texts once for both joins,
    unless the spans were stored in between.
    """
    lists = spans.groupBy("doc").agg(*[F.collect_list(c).alias(f"{c}s") for c in ("check", "start", "stop")])
    return docs.join(lists, "doc", "left")


def merged(text: bytes, checks, starts, stops) -> list[tuple[int, int]]:
    """The text's own spans, joined where they overlap or touch, in order."""
    if not checks:
        return []
    check = checksum(text)
    out: list[tuple[int, int]] = []
    for a, b in sorted((a, b) for c, a, b in zip(checks, starts, stops) if c == check):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def identified(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc`` and ``text`` as these functions take them: a null id below all others, a null text empty."""
    return docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-2 ** 63)).alias("doc"),
                       F.coalesce(text, F.lit("")).cast("binary").alias("text"))
