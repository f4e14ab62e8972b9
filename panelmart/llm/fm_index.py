"""Compressed indexes of word sequences, searched backwards, and the repeats they reveal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from panelmart.llm.recurrence import Windows, identified, recurring_spans, word_bounds, word_hashes


class WaveletTree:
    """A sequence of symbols in one bit a level, with counts every 64 bits: tells how often a symbol occurs before a place."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        self.depth = max(1, int(n_symbols - 1).bit_length())
        for level in range(self.depth - 1, -1, -1):
            bits = (symbols >> level) & 1 == 1
            packed = np.packbits(np.append(bits, np.zeros(64 + (-len(bits)) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int32))[:-1]
            self.levels.append((level, packed, before, len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.first = self._down(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _down(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for level, packed, before, zeros in self.levels:
            word, bit = place >> 6, (place & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            place = np.where((symbol >> level) & 1 == 1, zeros + ones, place - ones)
        return place

    def count_before(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self._down(symbol, place) - self.first[symbol]


class FMIndex:
    """Finds all places of a pattern of up to ``depth`` symbols, from its last symbol to its first.

    Suffixes are sorted by ``depth`` symbols, which is all that such patterns ask for.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int, depth: int):
        n = len(symbols)
        rank, known = symbols.astype(np.int64), 1
        while known < depth:
            key = rank * (n + n_symbols) + np.append(rank[known:], np.zeros(min(known, n), np.int64))[:n]
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
            known *= 2
        self.places = np.argsort(rank, kind="stable")
        self.tree = WaveletTree(symbols[self.places - 1], n_symbols)
        self.smaller = np.cumsum(np.bincount(symbols, minlength=n_symbols)) - np.bincount(symbols, minlength=n_symbols)

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in order of patterns with ``symbol`` put before them, from those of the patterns."""
        both = self.smaller[symbol], self.tree.count_before(np.append(symbol, symbol), np.append(low, high))
        return both[0] + both[1][:len(low)], both[0] + both[1][len(low):]


def earlier_windows(windows: Windows, texts: list[bytes], smallest: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Which windows of each text also occur in one whose smallest document is smaller.

    Every window streams through the index of all texts: its matching length reaches the window's
    if all its words extend the match. Words that occur once end any match, so they are indexed as a break.
    """
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    starts, ends = word_bounds(data)
    _, symbol, times = np.unique(word_hashes(data, starts, ends), return_inverse=True, return_counts=True)
    number = np.append(0, np.cumsum(times > 1))[1:]  # from 1; 0 is a break
    symbol = np.where(times[symbol] > 1, number[symbol], 0)
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    first = np.searchsorted(starts, text_starts)
    size = np.diff(np.append(first, len(starts)))
    # A break after each text keeps patterns inside it.
    own = np.arange(len(symbol)) + np.repeat(np.arange(len(texts)), size)
    sequence = np.zeros(len(symbol) + len(texts), np.int64)
    sequence[own] = symbol
    count = size - windows.length + 1
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first + np.arange(len(texts)), count)
    breaks = np.append(0, np.cumsum(sequence == 0))
    asking = np.flatnonzero(breaks[at + windows.length] == breaks[at])
    flags = np.zeros(len(at), bool)
    if not len(asking):
        return flags
    index = FMIndex(sequence, int(number[-1]) + 1, windows.length)
    owner = np.append(np.repeat(smallest, size + 1)[index.places], np.iinfo(np.int64).max)
    of = np.repeat(smallest, count)
    for part in np.array_split(asking, -(-len(asking) // 500_000)):
        place = at[part]
        low, high = np.zeros(len(part), np.int64), np.full(len(part), len(sequence))
        for step in range(windows.length - 1, -1, -1):
            low, high = index.extend(sequence[place + step], low, high)
        found, which = np.unique(low, return_index=True)
        least = np.minimum.reduceat(owner, np.stack([found, high[which]], 1).ravel())[::2]
        flags[part] = least[np.searchsorted(found, low)] < of[part]
    return flags


def repeated_words(docs: DataFrame, length: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, check, start, stop): all words covered by ``length`` consecutive ones that a document with a smaller id has too.

    Words are runs of anything but ASCII white space and are compared unchanged; spans count words
    and may overlap. Rows that share an id are one document to each other, so they repeat nothing.
    """
    return recurring_spans(identified(docs, doc_id, text), Windows(length, 4 if length >= 8 else 1, words=True), earlier_windows, across=True)
