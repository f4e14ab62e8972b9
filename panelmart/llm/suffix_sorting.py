"""Sorts the suffixes of a byte string by induction, with common prefixes, through queues on disk."""

from __future__ import annotations

import tempfile
from collections import deque

import numpy as np


class BucketQueue:
    """A priority queue of (position, common prefix) tuples whose priority is their first byte.

    Tuples of one byte leave in the order they came. They wait in memory up to ``most``
    bytes in all, and in temporary files beyond.
    """

    def __init__(self, most: int = 64_000_000):
        self.waiting: list[deque] = [deque() for _ in range(256)]
        self.held, self.most = 0, most

    def put(self, byte: int, positions: np.ndarray, common: np.ndarray) -> None:
        size = positions.nbytes + common.nbytes
        if self.held + size > self.most:
            file = tempfile.TemporaryFile()
            np.save(file, positions)
            np.save(file, common)
            self.waiting[byte].append(file)
        else:
            self.held += size
            self.waiting[byte].append((positions, common))

    def take(self, byte: int, most: int = 1 << 20) -> list[tuple[np.ndarray, np.ndarray]]:
        """What waits for this byte, by order of arrival, in arrays of up to about ``most`` tuples; again until nothing is left."""
        found, held = [], 0
        while self.waiting[byte] and held < most:
            part = self.waiting[byte].popleft()
            if isinstance(part, tuple):
                self.held -= part[0].nbytes + part[1].nbytes
            else:
                with part as file:
                    file.seek(0)
                    part = np.load(file), np.load(file)
            found.append(part)
            held += len(part[0])
        return [tuple(map(np.concatenate, zip(*found)))] if found else []


def _equal_bytes(x: np.ndarray) -> np.ndarray:
    """Leading zero bytes of 64-bit values other than 0."""
    return sum((x < np.uint64(1 << (8 * k))).astype(np.uint16) for k in range(1, 8))


def _sorted_seeds(text: np.ndarray, seeds: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes at ``seeds`` in order of their first ``cap`` bytes, each with its common prefix with the one before."""
    n = len(text)
    ahead = np.zeros(n + 8, np.uint64)
    padded = np.append(text, np.zeros(16, np.uint8))
    for k in range(8):
        ahead = (ahead << np.uint64(8)) | padded[k:k + n + 8]
    key = ahead[seeds]
    order = np.argsort(key, kind="stable")
    seeds, key = seeds[order], key[order]
    common = np.zeros(len(seeds), np.uint16)
    tied = np.zeros(len(seeds) + 1, bool)  # with the one before
    tied[1:-1] = key[1:] == key[:-1]
    common[1:][~tied[1:-1]] = _equal_bytes(key[1:] ^ key[:-1])[~tied[1:-1]]
    depth = 8
    while depth < cap and tied.any():
        at = np.flatnonzero(tied[:-1] | tied[1:])
        group = np.cumsum(~tied[at])
        key = ahead[np.minimum(seeds[at] + depth, n)]
        order = np.lexsort((key, group))
        seeds[at], key = seeds[at][order], key[order]
        apart = tied[at[1:]] & (key[1:] != key[:-1])
        common[at[1:][apart]] = depth + _equal_bytes(key[1:][apart] ^ key[:-1][apart])
        tied[at[1:][apart]] = False
        depth += 8
    common[tied[:-1]] = cap
    return seeds, np.minimum(common, cap)


class _Induction:
    """Puts the suffix before each scanned suffix in its queue, if it is of the wanted kind.

    Two suffixes that follow each other in a queue share one byte more than the least
    common prefix between those scanned that brought them.
    """

    def __init__(self, text: np.ndarray, wanted: np.ndarray, cap: int):
        self.text, self.wanted, self.cap = text, wanted, cap
        self.queue = BucketQueue()
        self.least = np.full(256, cap, np.uint16)  # since the last one put for each byte
        self.empty = np.ones(256, bool)

    def scan(self, positions: np.ndarray, common: np.ndarray, chunk: int = 1 << 16) -> None:
        for start in range(0, len(positions), chunk):
            self._scan(positions[start:start + chunk], common[start:start + chunk])

    def _scan(self, positions: np.ndarray, common: np.ndarray) -> None:
        levels = [common]
        while 2 << (len(levels) - 1) <= len(common):
            half, low = 1 << (len(levels) - 1), levels[-1]
            levels.append(np.minimum(low[:-half], low[half:]))
        table = np.zeros((len(levels), len(common)), np.uint16)
        for i, low in enumerate(levels):
            table[i, :len(low)] = low

        def lowest(a, b):  # from a up to b, both included
            level = np.frexp((b - a + 1).astype(np.float64))[1] - 1
            return np.minimum(table[level, a], table[level, b - (1 << level) + 1])

        chosen = np.flatnonzero((positions > 0) & self.wanted[positions - 1])
        byte = self.text[positions[chosen] - 1]
        order = np.argsort(byte, kind="stable")
        chosen, byte = chosen[order], byte[order]
        self.least, before = np.minimum(self.least, common.min()), self.least
        if not len(chosen):
            return
        first = np.append(True, byte[1:] != byte[:-1])
        value = lowest(np.where(first, 0, np.append(0, chosen[:-1] + 1)), chosen)
        value[first] = np.minimum(value[first], before[byte[first]])
        value = np.minimum(value + np.uint16(1), self.cap)
        starts = np.flatnonzero(first)
        bytes_met = byte[starts]
        value[starts[self.empty[bytes_met]]] = 0
        self.empty[bytes_met] = False
        ends = np.append(starts[1:], len(byte))
        last = chosen[ends - 1]
        rest = last + 1 < len(common)
        self.least[bytes_met] = self.cap
        self.least[bytes_met[rest]] = lowest(last[rest] + 1, np.full(rest.sum(), len(common) - 1))
        for b, i, j in zip(bytes_met.tolist(), starts.tolist(), ends.tolist()):
            self.queue.put(b, positions[chosen[i:j]] - 1, value[i:j])


def _common_prefix(text: np.ndarray, a: int, b: int, cap: int) -> int:
    n = min(cap, len(text) - max(a, b))
    apart = np.flatnonzero(text[a:a + n] != text[b:b + n])
    return int(apart[0]) if len(apart) else n


def sorted_suffixes(text: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in descending order of their first ``cap`` bytes, each with its common prefix (up to ``cap``) with the one before.

    The text must not hold the byte 0 near its end; a last byte 255 sees to that.

    A suffix is falling if it is greater than the next one, else rising. Only rising ones that follow
    a falling one are compared, a third of all at most. From them, scanning upwards induces the falling
    suffixes and from those, scanning downwards, all rising ones: bucket by bucket, in streams.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int32), np.zeros(0, np.uint16)
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)  # the ends of runs of one byte
    up = np.append(text[change[:-1]] < text[change[:-1] + 1], False)
    rising = np.repeat(up, np.diff(np.append(-1, change)))
    seeds = (np.flatnonzero(rising[1:] & ~rising[:-1]) + 1).astype(np.int32)
    seeds, seed_common = _sorted_seeds(text, seeds, cap)
    seed_bounds = np.searchsorted(text[seeds], np.arange(257))

    falling_by_byte = BucketQueue()
    pass_up = _Induction(text, ~rising, cap)
    end = int(text[-1])
    pass_up.queue.put(end, np.array([n - 1], np.int32), np.zeros(1, np.uint16))
    pass_up.empty[end] = False
    pass_up.least[end] = 0  # nothing before the end of the text is shared
    for byte in range(256):
        last = None
        while parts := pass_up.queue.take(byte):
            for positions, common in parts:
                falling_by_byte.put(byte, positions, common)
                pass_up.scan(positions, common)
                last = int(positions[-1])
        a, b = seed_bounds[byte], seed_bounds[byte + 1]
        if b > a:
            common = seed_common[a:b].copy()
            common[0] = 0 if last is None else _common_prefix(text, last, int(seeds[a]), cap)
            pass_up.scan(seeds[a:b], common)

    out = []
    pass_down = _Induction(text, rising, cap)
    for byte in range(255, -1, -1):
        last = None
        while parts := pass_down.queue.take(byte):
            for positions, common in parts:
                out.append((positions, common))
                pass_down.scan(positions, common)
                last = int(positions[-1])
        falling = []
        while parts := falling_by_byte.take(byte):
            falling += parts
        if falling:
            positions = np.concatenate([p for p, _ in falling])[::-1]
            common = np.concatenate([c for _, c in falling])[::-1]
            common = np.append(np.uint16(0 if last is None else _common_prefix(text, last, int(positions[0]), cap)), common[:-1])
            out.append((positions, common))
            pass_down.scan(positions, common)
    return np.concatenate([p for p, _ in out]), np.concatenate([c for _, c in out])
