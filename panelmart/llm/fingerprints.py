"""Order-independent document fingerprints: sums of vectors hashed from paragraphs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.llm.common import shards_for, total_bytes
from panelmart.llm.recurrence import mixed
from panelmart.llm.tokens import slices
from panelmart.session import stash

LANES = 128
#: Fewest bytes between two cuts that a sentence's own content gives, and most bytes without a cut.
NEAR, FAR = 8, 128
#: Bytes hashed at each place to choose the cuts, and pieces summed at a time.
WINDOW, AT_ONCE = 8, 1 << 16


def sentences(line: str) -> list[str]:
    """A line cut at its full stops."""
    return line.replace(". ", ".\n").split("\n")


def _cuts(data: bytes, ends: np.ndarray) -> np.ndarray:
    """Where pieces start and end in joined sentences that end at ``ends``.

    A sentence is cut where the next few bytes have a smaller hash than at all places near by, so an
    edit moves only the cuts beside it, whether or not the text has spaces. Stretches without such a
    place, like one short word repeated, are cut at about equal lengths, always at the same place in the word.
    """
    bounds = np.concatenate([[0], ends])
    if len(data) >= 2 * NEAR + WINDOW:
        windows = np.empty(len(data) - WINDOW + 1, np.uint64)
        for k in range(WINDOW):
            windows[k::WINDOW] = np.frombuffer(data, "<u8", (len(data) - k) // WINDOW, k)
        hashes = (mixed(windows) >> np.uint64(32)).astype(np.uint32)
        own = hashes[NEAR:-NEAR]
        lowest = np.ones(len(own), bool)
        for k in range(1, NEAR + 1):
            lowest &= own < hashes[NEAR - k:len(hashes) - NEAR - k]
            lowest &= own < hashes[NEAR + k:len(hashes) - NEAR + k]
        at = np.flatnonzero(lowest) + NEAR
        of = np.searchsorted(ends, at, "right")
        bounds = np.sort(np.concatenate([bounds, at[(at - bounds[of] >= NEAR) & (ends[of] - at >= NEAR + WINDOW)]]))
        more = np.maximum(np.diff(bounds) - NEAR - WINDOW, 0) // FAR
        nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
        at = np.repeat(bounds[:-1], more) + nth * FAR
        bounds = np.sort(np.concatenate([bounds, at + hashes[at[:, None] + np.arange(NEAR)].argmin(1)]))
    return bounds[np.diff(bounds, prepend=-1) > 0]


def _digests(data: bytes, bounds: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """A 128-bit hash of every piece and of how many equal ones its line has before it."""
    cut = bounds.tolist()
    found = np.frombuffer(bytearray().join(xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(cut, cut[1:])), np.uint8).reshape(-1, 16)
    keys = mixed(found.view(np.uint64)[:, 0] + lines.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    place = np.arange(len(order))
    nth = place - np.maximum.accumulate(np.where(np.diff(keys[order], prepend=~keys[order[:1]]) != 0, place, 0))
    for i, n in zip(order[nth > 0].tolist(), nth[nth > 0].tolist()):
        found[i] = np.frombuffer(xxhash.xxh3_128_digest(data[cut[i]:cut[i + 1]], n), np.uint8)
    return found


def fingerprint(texts: Iterable[str | None]) -> np.ndarray:
    """One row of 128 unsigned 16-bit lanes per text.

    Lines are cut into pieces of some ten to a hundred bytes, at full stops and at places that their own
    content gives. A piece of n bytes adds plus or minus the root of n to every lane, with signs from its
    128-bit hash; sums are modulo 2^16. So the order of lines has no effect, adding or
    taking away a line adds or subtracts its vector, and the square of a difference
    of two fingerprints estimates the bytes in which the texts differ; a line that a text
    repeats counts more. A null or empty text is all zeros.
    """
    lines = [(i, line) for i, t in enumerate(texts) for line in (t or "").split("\n")]
    sums = np.zeros((lines[-1][0] + 1 if lines else 0, LANES), np.int16)
    parts = [[p.encode("utf-8") for p in sentences(line)] for _, line in lines]
    data = b"".join(p for ps in parts for p in ps)
    if not data:
        return sums.view(np.uint16)
    ends = np.cumsum([len(p) for ps in parts for p in ps])
    bounds = _cuts(data, ends)
    of = np.searchsorted(ends[np.cumsum([len(ps) for ps in parts]) - 1], bounds[:-1], "right")
    digests = _digests(data, bounds, of)
    owners = np.array([i for i, _ in lines])[of]
    size = np.sqrt(np.diff(bounds)).round().astype(np.int16)
    for i in range(0, len(owners), AT_ONCE):
        some = slice(i, i + AT_ONCE)
        signs = np.unpackbits(digests[some], axis=1).view(np.int8) * np.int8(2) - np.int8(1)
        starts = np.flatnonzero(np.diff(owners[some], prepend=-1))
        sums[owners[some][starts]] += np.add.reduceat(signs * size[some, None], starts, axis=0, dtype=np.int16)
    return sums.view(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 to 1, the estimated share of content that two texts have in common, from fingerprints alone; equal ones give 1."""
    own = (a.view(np.int16).astype(float) ** 2).sum(1) + (b.view(np.int16).astype(float) ** 2).sum(1)
    apart = ((a - b).view(np.int16).astype(float) ** 2).sum(1)
    return np.where(apart == 0, 1.0, np.clip(1 - apart / np.where(own == 0, 1, own), 0, 1))


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the following text's start."""
    n = len(text) // 3
    return text[:len(text) - n] + following[:n]


ROW = ("doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
       "near_edited double, near_next double")
_KINDS = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.binary(), "fingerprint": pa.binary(),
          "edited_fingerprint": pa.binary(), "near_edited": pa.float64(), "near_next": pa.float64(),
          "_part": pa.int32(), "_edge": pa.string(), "_text": pa.string()}


def _batch(columns: dict[str, list], rows: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns.get(c, [None] * rows), k) for c, k in _KINDS.items()], list(_KINDS))


def _compared(ids: list, texts: list[str], following: list[str], own: np.ndarray, of_next: np.ndarray) -> pa.RecordBatch:
    changed = [edited(t, f) for t, f in zip(texts, following)]
    after = fingerprint(changed)
    return _batch({
        "doc_id": ids, "n_chars": [len(t) for t in texts],
        "edited_sha256": [hashlib.sha256(c.encode("utf-8")).digest() for c in changed],
        "fingerprint": [r.tobytes() for r in own], "edited_fingerprint": [r.tobytes() for r in after],
        "near_edited": likeness(own, after), "near_next": likeness(own, of_next)}, len(ids))


def compare_with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", per_part: int = 32_000_000) -> DataFrame:
    """Fingerprints of every document, of its edited text, and their likeness to it and to the next document.

    Next is by descending id, and after the last comes the first. Texts are sorted over the
    cluster once; a task compares neighbours as they stream by, and only the first and last
    document of each task meet in a small join. Null texts are empty; null ids come last; rows
    with one id follow each other in any order; a lone document is its own next.
    """
    parts = shards_for(total_bytes(docs, text), per_part)
    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
               .repartitionByRange(parts, F.col("doc_id").desc()).sortWithinPartitions(F.col("doc_id").desc()))

    def neighbours(batches):
        part = TaskContext.get().partitionId()
        last = None
        for batch in batches:
            ids, at = batch.column(0).to_pylist(), 0
            for texts in slices(batch.column(1).to_pylist()):
                prints, own_ids = fingerprint(texts), ids[at:at + len(texts)]
                at += len(texts)
                if last is None:
                    yield _batch({"_part": [part], "_edge": ["first"], "_text": texts[:1]}, 1)
                else:
                    texts, own_ids, prints = [last[1], *texts], [last[0], *own_ids], np.concatenate([last[2], prints])
                if len(texts) > 1:
                    yield _compared(own_ids[:-1], texts[:-1], texts[1:], prints[:-1], prints[1:])
                last = own_ids[-1], texts[-1], prints[-1:]
        if last is not None:
            yield _batch({"doc_id": [last[0]], "_part": [part], "_edge": ["last"], "_text": [last[1]]}, 1)

    found = stash(ordered.mapInArrow(neighbours, f"{ROW}, _part int, _edge string, _text string"), "fingerprints")
    firsts = found.where("_edge = 'first'").select("_part", F.col("_text").alias("_following"))
    order = Window.orderBy("_part")
    after = firsts.select("_part").select(F.col("_part").alias("_of"), F.coalesce(
        F.lead("_part").over(order), F.min("_part").over(Window.partitionBy())).alias("_part"))
    lasts = found.where("_edge = 'last'").select("doc_id", F.col("_text").alias("_own"), F.col("_part").alias("_of"))
    meeting = lasts.join(after, "_of").join(firsts, "_part").select("doc_id", "_own", "_following")

    def meet(batches):
        for batch in batches:
            ids, own, following = (c.to_pylist() for c in batch.columns)
            yield _compared(ids, own, following, fingerprint(own), fingerprint(following)).select(list(_KINDS)[:7])

    rows = found.where("_edge is null").drop("_part", "_edge", "_text").unionByName(meeting.mapInArrow(meet, ROW))
    as_text = {c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")}
    return rows.withColumns(as_text)
