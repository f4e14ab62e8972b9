"""Which tokens of two tokenizers cover the same bytes, and how often each pair of tokens does so in a corpus.

Two passes over the documents. The first aligns them and counts linked pairs per task; a minimal perfect hash of all
distinct pairs then gives every pair its place in a dense vector, and the tasks' vectors are summed in a tree.
The second pass aligns the documents again and looks up the counts of their links.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.llm.recurrence import mixed
from panelmart.llm.tokens import TokenCounter, chunks_of, slices
from panelmart.session import stash

#: Parts of the pairs, dealt by the second tokenizer's id, and how many vectors one node of the tree adds up.
PARTS, FAN = 32, 64
#: Characters aligned at once, which bounds what a task holds besides its known stretches.
SLICE = 500_000


def model_file(name: str, folder: str | None = None) -> bytes:
    """A binary tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class PerfectHash:
    """Gives each of n distinct 64-bit keys its own number below n, at about three bits a key.

    On each level a key marks a bit; those alone at theirs stay there and the rest go on to the next level.
    A key's number is how many bits are set before its own. Other keys get any number or -1.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        before = np.cumsum([0] + [int(bits.sum()) for bits in levels])
        self.ranks = [np.cumsum(bits, dtype=np.int64) - 1 + b for bits, b in zip(levels, before)]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(mixed(keys.view(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % 2 ** 64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            size = len(keys) * 3 // 2 + 8
            at = cls._place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = self._place(keys[left], level, len(bits))
            found = bits[at]
            out[left[found]] = ranks[at[found]]
            left = left[~found]
        return out

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.levels), *map(len, self.levels)], np.int64)
        return sizes.tobytes() + b"".join(np.packbits(bits).tobytes() for bits in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        n = int(np.frombuffer(data, np.int64, 1)[0])
        levels, at = [], 8 * (n + 1)
        for size in np.frombuffer(data, np.int64, n, 8).tolist():
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, -(-size // 8), at), count=size).astype(bool))
            at += -(-size // 8)
        return cls(levels)


class Aligner:
    """Aligns the tokens of a byte-level and a sentencepiece vocabulary, each distinct stretch between spaces once.

    Both vocabularies start a token at a single space between two other characters, so what lies between such
    places is aligned by itself. Up to ``most`` stretches are kept; the number of each is its place in the arrays.
    Their groups are written out only ``with_groups``.
    """

    def __init__(self, spec: str, model: bytes, most: int = 200_000, with_groups: bool = True):
        import sentencepiece

        self.with_groups = with_groups

        self.first = TokenCounter(spec).fast
        if self.first is None:
            raise ValueError("the first tokenizer must have a byte-level vocabulary")
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.most = most
        special = set(range(self.first.n_vocab)) - set(self.first._mergeable_ranks.values())
        self.bytes = ([b"" if i in special else self.first.decode_single_token_bytes(i) for i in range(self.first.n_vocab)],
                      [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode("utf-8")
                       for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.vocab_size())))])
        self.lengths = [np.array([len(b) for b in table]) for table in self.bytes]
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sound, self.sizes, self.links = np.zeros(0, bool), np.zeros((0, 4), np.int64), np.zeros(0, np.int64)

    def _encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Both token lists of a text that starts with a space, or None where either one does not spell it."""
        ids = self.first.encode_ordinary(text), self.second.encode(text[1:], num_threads=1)
        spelled = [b"".join(map(table.__getitem__, i)) for table, i in zip(self.bytes, ids)]
        return ids if spelled[0] == spelled[1] == text.encode("utf-8") else None

    def _add(self, texts: list[str]) -> None:
        """Aligns new stretches, all at once, or in halves where one of them is not spelled alike."""
        ids = self._encode("".join(texts))
        if ids is None:
            if len(texts) > 1:
                self._add(texts[:len(texts) // 2])
                self._add(texts[len(texts) // 2:])
            else:
                self._keep(texts, [""], np.zeros(1, bool), np.zeros((1, 4), np.int64), np.zeros(0, np.int64))
            return
        a, b = (np.array(i, np.int64) for i in ids)
        end_a, end_b = (np.cumsum(lengths[i]) for lengths, i in zip(self.lengths, (a, b)))
        ends = np.cumsum([len(t.encode("utf-8")) for t in texts])
        # A group ends where tokens of both end; a link joins tokens that share a byte.
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        start_a = end_a - self.lengths[0][a]
        low, high = np.searchsorted(end_b, start_a, side="right"), np.searchsorted(end_b, end_a)
        each = high - low + 1
        partner = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(low, each)
        links = np.repeat(a, each) << 32 | b[partner]
        of = [np.searchsorted(ends, x) for x in (end_a, end_b, cuts)]
        counts = [np.bincount(o, minlength=len(texts)) for o in of]
        n_links = np.bincount(of[0], each, len(texts)).astype(np.int64)
        joined = self._written(ids, np.searchsorted(end_a, cuts) + 1, np.searchsorted(end_b, cuts) + 1, counts[2]) if self.with_groups else []
        self._keep(texts, joined, np.ones(len(texts), bool), np.column_stack([*counts, n_links]), links)

    @staticmethod
    def _written(ids, until_a: np.ndarray, until_b: np.ndarray, per_text: np.ndarray) -> list[str]:
        """The groups of each text: ids of both tokenizers up to where each group ends."""
        shown_a, shown_b = list(map(str, ids[0])), list(map(str, ids[1]))
        groups, at_a, at_b = [], 0, 0
        for to_a, to_b in zip(until_a.tolist(), until_b.tolist()):
            if to_a - at_a == to_b - at_b == 1:
                groups.append(f"{shown_a[at_a]}|{shown_b[at_b]}")
            else:
                groups.append(f"{','.join(shown_a[at_a:to_a])}|{','.join(shown_b[at_b:to_b])}")
            at_a, at_b = to_a, to_b
        stops = np.cumsum(per_text).tolist()
        return [";".join(groups[i:j]) for i, j in zip([0, *stops[:-1]], stops)]

    def _keep(self, texts, groups, sound, sizes, links) -> None:
        self.known.update(zip(texts, range(len(self.known), len(self.known) + len(texts))))
        self.groups += groups
        self.sound, self.sizes = np.concatenate([self.sound, sound]), np.concatenate([self.sizes, sizes])
        self.links = np.concatenate([self.links, links])

    def full(self) -> bool:
        return len(self.known) > self.most

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The stretches of all texts as numbers, how many each text has, and which texts both vocabularies spell."""
        cut = [chunks_of(" " + t) if t else [] for t in texts]
        new = set(chain.from_iterable(cut)).difference(self.known)
        # Joined with others, a stretch that ends in white space could merge with the next one's space.
        loose = [t for t in new if t[-1].isspace()]
        close = sorted(new.difference(loose))
        for i in range(0, len(close), 20_000):
            self._add(close[i:i + 20_000])
        for t in loose:
            self._add([t])
        sizes = np.array([len(c) for c in cut], np.int64)
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, int(sizes.sum()))
        wrong = np.bincount(np.repeat(np.arange(len(cut)), sizes), ~self.sound[numbers], len(cut))
        return numbers, sizes, (wrong == 0) & (sizes > 0)


def _binary(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values, np.int64).tobytes()


def _read(column) -> list[np.ndarray]:
    return [np.frombuffer(x, np.int64) for x in column.to_pylist()]


def _part(keys: np.ndarray) -> np.ndarray:
    return (keys & (2 ** 32 - 1)) % PARTS


def _tree(rows: DataFrame, nodes: int, add, schema: str) -> DataFrame:
    """One row per part: ``add`` joins the rows of up to FAN nodes at a time, so no task reads more, whatever the input."""
    while nodes > 1:
        nodes = -(-nodes // FAN)
        rows = rows.withColumn("node", F.floor(F.col("node") / FAN)).groupBy("part", "node").applyInArrow(add, schema)
    return rows


def count_links(texts: DataFrame, spec: str, model: bytes) -> DataFrame:
    """How often tokens of both vocabularies are linked, over all rows of ``texts`` (column ``text``).

    One row per part of the pairs: ``hash`` (a :class:`PerfectHash`), and by the numbers it gives, ``keys`` (first id
    times 2^32 plus second id), ``counts``, and ``best``, the highest count of the key's second id, each as 64-bit integers.
    """
    def count(batches):
        aligner, times = Aligner(spec, model, with_groups=False), np.zeros(0, np.int64)
        node = TaskContext.get().partitionId()

        def flush():
            keys, at = np.unique(aligner.links, return_inverse=True)
            counts = np.bincount(at, np.repeat(times, aligner.sizes[:, 3]), len(keys)).astype(np.int64)
            keys, counts = keys[counts > 0], counts[counts > 0]
            part = _part(keys)
            found = np.unique(part).tolist()
            return pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int32()), pa.array([node] * len(found), pa.int64()),
                 *[pa.array([_binary(x[part == p]) for p in found], pa.binary()) for x in (keys, counts)]], ["part", "node", "keys", "counts"])

        for batch in batches:
            for part in slices(batch.column("text").to_pylist(), SLICE):
                numbers, sizes, sound = aligner.align(part)
                times = np.append(times, np.zeros(len(aligner.known) - len(times), np.int64))
                times += np.bincount(numbers[np.repeat(sound, sizes)], minlength=len(times))
                if aligner.full():
                    yield flush()
                    aligner.clear()
                    times = np.zeros(0, np.int64)
        if len(times):
            yield flush()

    def unite(table: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate(_read(table.column("keys"))))
        return pa.table([table.column("part")[:1], table.column("node")[:1], pa.array([_binary(keys)], pa.binary())], names=["part", "node", "keys"])

    def hashed(batches):
        for batch in batches:
            hashes, ordered = [], []
            for keys in _read(batch.column("keys")):
                function = PerfectHash.of(keys)
                own = np.empty_like(keys)
                own[function.numbers(keys)] = keys
                hashes.append(function.to_bytes())
                ordered.append(_binary(own))
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(hashes, pa.binary()), pa.array(ordered, pa.binary())],
                                             ["part", "hash", "keys"])

    def dense(batches):
        for batch in batches:
            vectors = []
            for data, size, keys, counts in zip(batch.column("hash").to_pylist(), batch.column("size").to_pylist(),
                                                _read(batch.column("keys")), _read(batch.column("counts"))):
                vector = np.zeros(size, np.int64)
                np.add.at(vector, PerfectHash.from_bytes(data).numbers(keys), counts)
                vectors.append(_binary(vector))
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("node"), pa.array(vectors, pa.binary())],
                                             ["part", "node", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum(_read(table.column("counts")), axis=0)
        return pa.table([table.column("part")[:1], table.column("node")[:1], pa.array([_binary(total)], pa.binary())], names=["part", "node", "counts"])

    def with_best(batches):
        for batch in batches:
            best = []
            for keys, counts in zip(_read(batch.column("keys")), _read(batch.column("counts"))):
                second, at = np.unique(keys & (2 ** 32 - 1), return_inverse=True)
                highest = np.zeros(len(second), np.int64)
                np.maximum.at(highest, at, counts)
                best.append(_binary(highest[at]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.binary())], [*batch.schema.names, "best"])

    counted = stash(texts.select("text").mapInArrow(count, "part int, node long, keys binary, counts binary"), "links")
    nodes = 1 + (counted.agg(F.max("node")).first()[0] or 0)
    # The root has one node, also where a single task counted more than once.
    key_sets = _tree(counted.select("part", "node", "keys"), max(nodes, 2), unite, "part int, node long, keys binary")
    hashes = stash(key_sets.mapInArrow(hashed, "part int, hash binary, keys binary"), "pair-hashes")
    sized = hashes.select("part", "hash", (F.octet_length("keys") / 8).cast("long").alias("size"))
    vectors = counted.join(sized, "part").mapInArrow(dense, "part int, node long, counts binary")
    sums = _tree(vectors, max(nodes, 2), add, "part int, node long, counts binary")
    return hashes.join(sums.select("part", "counts"), "part").mapInArrow(
        with_best, "part int, hash binary, keys binary, counts binary, best binary")


@dataclass
class LinkCounts:
    """Counts of pairs by perfect hash. A key that was not counted is told by the key at its number."""

    parts: dict[int, tuple[PerfectHash, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: list[tuple]) -> "LinkCounts":
        return cls({p: (PerfectHash.from_bytes(h), *[np.frombuffer(x, np.int64) for x in others]) for p, h, *others in rows})

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's count, and whether it is its second id's highest; 0 and False for keys not counted here."""
        counts, best, part = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool), _part(keys)
        for p, (function, known, counted, highest) in self.parts.items():
            at = np.flatnonzero(part == p)
            number = function.numbers(keys[at])
            right = number >= 0
            right[right] = known[number[right]] == keys[at[right]]
            at, number = at[right], number[right]
            counts[at], best[at] = counted[number], counted[number] == highest[number]
        return counts, best


ADDED = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string", "n_best": "long", "count_sum": "long"}


def align_tokenizers(docs: DataFrame, spec: str, model: bytes, text: str = "text", most_pairs: int = 4_000_000) -> DataFrame:
    """``docs`` with the aligned tokens of two tokenizers and how common their links are in all of ``docs``.

    ``spec`` is a byte-level tokenizer's JSON file, ``model`` a sentencepiece model. Both encode a space and the text.
    Added columns: ``n_a`` and ``n_b`` (tokens), ``n_groups`` (the shortest stretches of bytes at whose ends tokens of both
    end), ``n_links`` (pairs of tokens that share a byte), ``groups`` (``a1,a2|b1;a3|b2,b3``: ids in order), ``n_best`` (links
    whose pair is the most frequent one of its second id, ties included) and ``count_sum`` (the pairs' counts over all links).

    A text that is null, empty, or that either vocabulary can't spell byte by byte has no tokens: zeros and ``''``.
    Repeated rows count as often as they occur; an empty table gives an empty result; columns of ``docs`` named like
    an added one are replaced. Counts reach the tasks as broadcasts of about ``most_pairs`` pairs at most (under 150 MB); more
    pairs, which the product of the vocabularies bounds, are looked up in several rounds within the same tasks.
    """
    texts = docs.select(F.col(text).alias("text"))
    table = stash(count_links(texts, spec, model), "link-counts")
    sizes = sorted((r.part, r.n) for r in table.select("part", (F.octet_length("keys") / 8).cast("long").alias("n")).collect())
    rounds: list[list[int]] = [[]]
    held = 0
    for part, n in sizes:
        if held and held + n > most_pairs:
            rounds.append([])
            held = 0
        rounds[-1].append(part)
        held += n
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ADDED])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    context, out = docs.sparkSession.sparkContext, kept
    for number, parts in enumerate(rounds):
        counts = context.broadcast([tuple(r) for r in table.where(F.col("part").isin(parts)).collect()])
        out = out.mapInArrow(_look_up(spec, model, text, counts, first=number == 0), fields + "".join(f", {c} {t}" for c, t in ADDED.items()))
    return out.drop(text)


def _look_up(spec: str, model: bytes, text: str, counts, first: bool):
    """Aligns documents and adds up their links' counts; rounds after the first add to what the others found."""
    def add(batches):
        aligner, known = Aligner(spec, model, with_groups=first), LinkCounts.of(counts.value)
        found = np.zeros((0, 2), np.int64)
        for batch in batches:
            at = 0
            for part in slices(batch.column(text).to_pylist(), SLICE):
                numbers, sizes, sound = aligner.align(part)
                new = len(found)
                if new < len(aligner.known):
                    each = aligner.sizes[new:, 3]
                    count, best = known.look_up(aligner.links[aligner.sizes[:new, 3].sum():])
                    owner = np.repeat(np.arange(len(each)), each)
                    sums = np.zeros((len(each), 2), np.int64)
                    np.add.at(sums, owner, np.column_stack([best, count]))
                    found = np.concatenate([found, sums])
                rows = batch.slice(at, len(part))
                at += len(part)
                ends = np.cumsum(sizes)
                total = np.concatenate([np.zeros((1, 6), np.int64), np.cumsum(np.hstack([aligner.sizes, found])[numbers], axis=0)])
                values = (total[ends] - total[ends - sizes]) * sound[:, None]
                if first:
                    groups = [";".join(map(aligner.groups.__getitem__, numbers[e - s:e].tolist())) if ok else ""
                              for e, s, ok in zip(ends.tolist(), sizes.tolist(), sound.tolist())]
                    columns = [*rows.columns, *[pa.array(values[:, i]) for i in range(4)], pa.array(groups, pa.string()),
                               pa.array(values[:, 4]), pa.array(values[:, 5])]
                    yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names, *ADDED])
                else:
                    before = [rows.column(c).to_numpy() for c in ("n_best", "count_sum")]
                    columns = [*rows.columns[:-2], *[pa.array(b + values[:, 4 + i]) for i, b in enumerate(before)]]
                    yield pa.RecordBatch.from_arrays(columns, rows.schema.names)
                if aligner.full():
                    aligner.clear()
                    found = np.zeros((0, 2), np.int64)

    return add
