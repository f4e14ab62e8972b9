"""Packs documents into training sequences by vector best fit."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.llm.common import shards_for
from panelmart.llm.tokens import WordCachedTokenizer, slices
from panelmart.session import stash

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold: tokens, documents, and attention cost (the sum of squared lengths).

    ``weights`` rank the three in choosing a sequence. By default the last two never bind,
    as no sequence of ``tokens`` tokens can exceed them, and serve to break ties.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-3)
    rule: str = "residual"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], dtype=np.float64)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each piece, longest pieces first.

    A piece goes to the open bin that has room in all three capacities and, by ``rule``,
    keeps the smallest weighted residual norm ("residual") or has the largest weighted dot
    product of demand and residual ("dot"); ties go to the oldest bin. It opens a bin if none fits.
    """
    limits, weights = capacity.limits(), np.array(capacity.weights)
    demand = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2], 1) / limits
    if len(lengths) and (demand.max(0) > 1).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room, numbers, filled = np.empty((3, 256)), np.empty(256, np.int64), np.zeros(256, np.int64)
    n_open = n_bins = 0
    least = demand.min(0) if len(lengths) else None
    slack = 1e-12
    for i in np.argsort(-lengths, kind="stable"):
        need = demand[i][:, None]
        left = room[:, :n_open] - need
        fits = (left > -slack).all(0)
        if fits.any():
            score = weights @ left ** 2 if capacity.rule == "residual" else -((weights[:, None] * need * room[:, :n_open]).sum(0))
            at = int(np.where(fits, score, np.inf).argmin())
            room[:, at] = left[:, at]
        else:
            if n_open == room.shape[1]:
                room = np.concatenate([room, np.empty_like(room)], 1)
                numbers, filled = np.concatenate([numbers, numbers]), np.concatenate([filled, filled])
            at = n_open
            room[:, at], numbers[at], filled[at] = 1 - demand[i], n_bins, 0
            n_open += 1
            n_bins += 1
        bins[i], offsets[i] = numbers[at], filled[at]
        filled[at] += lengths[i]
        if (room[:, at] < least - slack).any():  # full: the last open bin takes its place
            n_open -= 1
            room[:, at], numbers[at], filled[at] = room[:, n_open], numbers[n_open], filled[n_open]
    return bins, offsets


def tokenized_pieces(docs: DataFrame, tokenizer: str, longest: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids, ended by id 0, in pieces of at most ``longest``; only longer documents are cut.

    A null or empty text is the single id 0. ``ids`` holds a piece's tokens as little-endian unsigned
    32-bit integers, and ``ids_crc32`` is their checksum.
    """
    def cut(batches):
        encoder = WordCachedTokenizer(tokenizer)
        for batch in batches:
            names = iter(batch.column(0).to_pylist())
            for texts in slices(batch.column(1).to_pylist()):
                rows = []
                for ids, doc in zip(encoder.ids(texts), names):
                    ids += b"\0\0\0\0"
                    for piece, at in enumerate(range(0, len(ids), 4 * longest)):
                        part = ids[at:at + 4 * longest]
                        rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), text).mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), per_lot: int = 10_000) -> DataFrame:
    """``pieces`` (with a ``length``) and their ``sequence_id`` and ``offset``.

    Pieces are dealt at random into lots of about ``per_lot`` and each lot is packed by
    :func:`best_fit`. A lot leaves about one sequence part-filled, so dividing the work
    costs about one sequence in several thousand, at any size of the table. Columns named
    ``sequence_id`` or ``offset`` are replaced; repeated rows are packed each; an empty
    table gives an empty result.
    """
    pieces = stash(pieces.drop("sequence_id", "offset"), "pieces")
    lots = shards_for(pieces.count(), per_lot)
    columns = pieces.columns
    dealt = pieces.withColumn("_lot", F.pmod(F.xxhash64(*columns), F.lit(lots)))

    def one_lot(table: pa.Table) -> pa.Table:
        bins, offsets = best_fit(table.column("length").to_numpy(), capacity)
        lot = table.column("_lot")[0].as_py()
        return (table.select(columns).append_column("sequence_id", pa.array(bins * lots + lot, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64())))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return dealt.groupBy("_lot").applyInArrow(one_lot, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: Capacity = Capacity(), doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """All documents packed: one row per piece with its tokens and its place, see :func:`tokenized_pieces` and :func:`pack`.

    The ``ids`` of a sequence's pieces, joined by ``offset``, are the sequence.
    """
    packed = pack(tokenized_pieces(docs, tokenizer, capacity.tokens, doc_id, text), capacity)
    return packed.select(*[c for c in packed.columns if c != "ids"], "ids")
