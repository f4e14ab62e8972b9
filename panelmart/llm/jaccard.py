"""Joins documents whose word n-gram sets are similar, exactly, by prefix trees over candidate groups."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from math import ceil, exp, floor, sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.llm.common import shards_for, total_bytes
from panelmart.llm.components import components
from panelmart.llm.recurrence import _ODD, dealt, groups_of, identified, mixed, text_slices, word_bounds, word_hashes
from panelmart.session import stash


def shingle_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """Each text's distinct n-word sequences as sorted 64-bit hashes, A to Z lower-cased.

    A text of fewer words is one sequence; one without words has none.
    """
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends = word_bounds(data)
    words = word_hashes(data, starts, ends)
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    combined = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n):
        combined = combined * _ODD + words[k:k + len(combined)]
    combined = mixed(combined)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= n:
            out.append(np.unique(combined[a:b - n + 1]))
        elif b > a:
            whole = b - a
            for w in words[a:b].tolist():
                whole = (whole * int(_ODD) + w) % 2 ** 64
            out.append(mixed(np.array([whole], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def set_hash(shingles: np.ndarray) -> int:
    """One 64-bit number for a set, as a signed integer; sets with equal numbers are taken as equal."""
    return int(mixed(np.array([np.sum(mixed(shingles ^ _ODD), dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


@dataclass(frozen=True)
class Similarity:
    """Sets are linked from ``percent`` % on: 100 * intersection >= percent * union."""

    n: int = 5
    percent: int = 80

    def linked(self, shared: np.ndarray, a: np.ndarray, b: int) -> np.ndarray:
        return 100 * shared >= self.percent * (a + b - shared)


def measured_sets(docs: DataFrame, similarity: Similarity, buckets: int, most_rows: int = 2_000_000) -> DataFrame:
    """(doc, n_shingles, node, candidate) per document: its set's size and hash, and whether it can have a link at all.

    A set lacks at most ``100 - percent`` % of its shingles in any set it is linked with. One with more shingles
    that no other document has is no candidate, which rules out most texts before any are compared,
    whatever passages they share. Every second shingle is looked at for 80 %, every fourth for 90 %, so texts
    with over 40 % of their own are found; the others stay, and no link is lost.

    Documents are counted in runs of one task. A shingle that several of a run have goes to its bucket once,
    so one in a third of all documents burdens no bucket. ``docs`` is read from files: its rows keep their order.
    """
    every = np.uint64(max(1, 40 // max(1, 100 - similarity.percent)))

    def find(batches):
        ids, nodes, sizes, parts, size, run = [], [], [], [], 0, TaskContext.get().partitionId() << 32

        def flush():
            values = np.concatenate(parts)
            owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts]).astype(np.uint16)
            order, starts, _ = groups_of(values)
            single = np.diff(np.append(starts, len(values))) == 1
            values, owner = values[order[starts]] // every, owner[order[starts]]
            bucket = (values % np.uint64(buckets)).astype(np.int32)
            short = (values // np.uint64(buckets)).astype(np.uint32)  # two that are mixed up count as found twice
            about = np.column_stack([ids, nodes, sizes]).astype(np.int64).tobytes()
            return pa.RecordBatch.from_arrays([
                pa.array(range(buckets), pa.int32()), pa.array([run] * buckets, pa.int64()),
                pa.array([about if b == run % buckets else None for b in range(buckets)], pa.binary()),
                *[pa.array(dealt(x, b, buckets), pa.binary()) for x, b in (
                    (short[single], bucket[single]), (owner[single], bucket[single]), (short[~single], bucket[~single]))]],
                ["bucket", "run", "about", "single", "owners", "several"])

        for batch in batches:
            for docs_here, texts in text_slices(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                for doc, shingles in zip(docs_here, shingle_sets(texts, similarity.n)):
                    ids.append(doc)
                    nodes.append(set_hash(shingles) if len(shingles) else 0)
                    sizes.append(len(shingles))
                    parts.append(shingles[shingles % every == 0])
                    size += len(parts[-1])
                    if size >= most_rows or len(parts) == 2 ** 16:
                        yield flush()
                        ids, nodes, sizes, parts, size, run = [], [], [], [], 0, run + 1
        if parts:
            yield flush()

    def found_once(table: pa.Table) -> pa.Table:
        single, owners, several = (table.column(c).to_pylist() for c in ("single", "owners", "several"))
        values = np.frombuffer(b"".join(single), np.uint32)
        others = np.frombuffer(b"".join(several), np.uint32)
        order, starts, _ = groups_of(np.concatenate([values, others, others]))
        once = np.zeros(len(order), bool)
        once[order[starts[np.diff(np.append(starts, len(order))) == 1]]] = True
        bounds = np.cumsum([0] + [len(o) // 2 for o in owners])
        own = [np.frombuffer(o, np.uint16)[once[a:b]].tobytes() for o, a, b in zip(owners, bounds[:-1], bounds[1:])]
        return pa.table({"run": table.column("run"), "about": table.column("about"), "own": pa.array(own, pa.binary())})

    def decide(table: pa.Table) -> pa.Table:
        about = np.frombuffer(next(a for a in table.column("about").to_pylist() if a is not None), np.int64).reshape(-1, 3)
        own = np.bincount(np.frombuffer(b"".join(table.column("own").to_pylist()), np.uint16), minlength=len(about))
        size = about[:, 2]
        return pa.table({"doc": pa.array(about[:, 0]), "n_shingles": pa.array(size), "node": pa.array(about[:, 1], mask=size == 0),
                         "candidate": pa.array((size > 0) & (100 * own <= (100 - similarity.percent) * size))})

    runs = docs.mapInArrow(find, "bucket int, run long, about binary, single binary, owners binary, several binary")
    return (runs.groupBy("bucket").applyInArrow(found_once, "run long, about binary, own binary")
            .groupBy("run").applyInArrow(decide, "doc long, n_shingles long, node long, candidate boolean"))


@lru_cache(maxsize=None)
def size_class(size: int) -> tuple[int, int, int]:
    """The number of the class of set sizes that ``size`` is in, and its smallest and largest size."""
    number, low = 0, 1
    while True:
        after = max(low + 1, ceil(low * 1.25))
        if size < after:
            return number, low, after - 1
        number, low = number + 1, after


@lru_cache(maxsize=None)
def parts_of_class(low: int, high: int, percent: int) -> tuple[int, int]:
    """Into how many parts sets of a class are cut, and how many of these two linked sets have alike at least.

    Linked sets, the smaller of at most ``high``, differ in so many shingles at most. More parts than
    that leave some without a difference. There are so many more that those with fewer than two
    shingles, which say little, are not all of them in most sets.
    """
    differing = floor(high * (100 - percent) / percent + 1e-9)
    if differing == 0:
        return 1, 1
    for alike in range(2, differing + 2):
        parts = differing + alike
        mean = low / parts
        small = parts * exp(-mean) * (1 + mean)
        if small + 2 * sqrt(small) < alike:
            return parts, alike
    return differing + max(2, differing // 3), max(2, differing // 3)


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a set's parts. Linked sets have one in common at least.

    Shingles fall into parts by hash, and two linked sets have ``alike`` equal parts at least. So if
    fewer than that have less than some number of shingles, an equal part with as many exists, and
    smaller ones need no hash. Each set takes the largest such number; of two linked sets, the one
    with the larger number shows that both have hashed an equal part.
    """
    size, out = len(shingles), []
    if not size:
        return np.zeros(0, np.uint64)
    smallest = -(-size * percent // 100)
    step = size
    while True:  # the class of the set's size, and those of smaller sets that it can be linked with
        number, low, high = size_class(step)
        parts, alike = parts_of_class(low, high, percent)
        salted = mixed(shingles + np.uint64((number + 1) * int(_ODD) % 2 ** 64))
        part = (salted % np.uint64(parts)).astype(np.int64)
        held = np.bincount(part, minlength=parts)
        least = np.partition(held, alike - 1)[alike - 1]  # fewer than alike parts hold less
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part, salted)
        met = np.flatnonzero(held >= least)
        out.append(mixed(sums[met] + mixed((met + 1 + number * 2 ** 32).astype(np.uint64))))
        if low <= smallest:
            return np.concatenate(out)
        step = low - 1


def _stars(key: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key with its smallest node, and the links of the key's other nodes to that one, each once."""
    order, starts, group = groups_of(key)
    if not len(order):
        return np.zeros((0, 2), np.int64), np.zeros((0, 2), np.int64)
    node = node[order]
    hub = np.minimum.reduceat(node, starts)
    links = np.column_stack([node, hub[group]])[node != hub[group]]
    return np.column_stack([key[order][starts], hub]), np.unique(links, axis=0)


def candidate_links(docs: DataFrame, similarity: Similarity, buckets: int, most_rows: int = 2_000_000) -> DataFrame:
    """(a, b): links between set hashes that join all sets with a signature in common.

    Signatures travel in arrays. Those that several sets of one task share are linked there, and one
    of the sets goes on to the signature's bucket, so large groups of copies burden no bucket.
    """
    def find(batches):
        keys, nodes, size = [], [], 0

        def flush():
            hubs, links = _stars(np.concatenate(keys).view(np.int64), np.concatenate(nodes))
            spread = lambda x: (mixed(x.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
            return pa.RecordBatch.from_arrays([
                pa.array(range(buckets), pa.int32()), pa.array(dealt(hubs, spread(hubs[:, 0].copy()), buckets), pa.binary()),
                pa.array(dealt(links, spread(links[:, 0].copy()), buckets), pa.binary())], ["bucket", "hubs", "links"])

        for batch in batches:
            texts = batch.column("text").to_pylist()
            for _, part in text_slices(texts, texts):
                for shingles in shingle_sets(part, similarity.n):
                    found = signatures(shingles, similarity.percent)
                    if len(found):
                        keys.append(found)
                        nodes.append(np.full(len(found), set_hash(shingles)))
                        size += len(found)
                if size >= most_rows:
                    yield flush()
                    keys, nodes, size = [], [], 0
        if size:
            yield flush()

    def join(table: pa.Table) -> pa.Table:
        read = lambda c: np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64).reshape(-1, 2)
        hubs = read("hubs")
        links = np.concatenate([read("links"), _stars(hubs[:, 0], hubs[:, 1])[1]])
        return pa.table({"a": pa.array(links[:, 0]), "b": pa.array(links[:, 1])})

    return docs.mapInArrow(find, "bucket int, hubs binary, links binary").groupBy("bucket").applyInArrow(join, "a long, b long")


def trie_join(sets: list[np.ndarray], similarity: Similarity) -> np.ndarray:
    """For each set the number of the first set that links connect it with.

    Shingles are ordered by how many sets have them, the most frequent first, and the sets form a
    prefix tree in that order. A node knows how much every set shares with the path to it, so sets
    below one node count their common part once. Sets that cannot reach the threshold even if they
    share all that remains are dropped on the way, and a branch ends where none is left.
    """
    n = len(sets)
    label = np.arange(n)
    size = np.array([len(s) for s in sets])
    shingle, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), size)
    rank = np.empty(len(shingle), np.int64)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(shingle))
    several = times[token] > 1  # a shingle of one set is shared with none
    token, owner = rank[token[several]], owner[several]
    order = np.lexsort((owner, token))
    holders = owner[order]
    holder_start = np.searchsorted(token[order], np.arange(len(shingle) + 1))
    order = np.lexsort((token, owner))
    path_start = np.searchsorted(owner[order], np.arange(n + 1))
    paths = token[order]
    path = [paths[a:b] for a, b in zip(path_start[:-1], path_start[1:])]
    length = np.diff(path_start)
    line = sorted(range(n), key=lambda i: path[i].astype(">i8").tobytes())
    stack = [(0, n, 0, np.zeros(n, np.int64), np.arange(n))]
    while stack:
        low, high, depth, shared, alive = stack.pop()
        first, last = path[line[low]], path[line[high - 1]]
        common = min(len(first), len(last))
        apart = np.flatnonzero(first[depth:common] != last[depth:common])
        end = depth + int(apart[0]) if len(apart) else common
        if end > depth:
            met = np.concatenate([holders[holder_start[t]:holder_start[t + 1]] for t in first[depth:end].tolist()])
            shared = shared + np.bincount(met, minlength=n)[alive]
        below = np.array(line[low:high])
        # All that may still be shared: the rest of the set's path, or the longest rest below this node.
        reach = shared + np.minimum(length[alive] - shared, length[below].max() - end)
        keep = similarity.linked(reach, size[alive], int(size[below].min()))
        alive, shared = alive[keep], shared[keep]
        if len(alive) <= 1:
            continue
        at = low
        while at < high and len(path[line[at]]) == end:
            own = line[at]
            linked = alive[similarity.linked(shared, size[alive], int(size[own]))]
            roots = np.unique(label[linked])
            if len(roots) > 1:
                label[np.isin(label, roots)] = roots[0]
            at += 1
        while at < high:
            token_here, stop = path[line[at]][end], at + 1
            low_end, high_end = at + 1, high
            while low_end < high_end:  # the last set with the same next shingle
                middle = (low_end + high_end) // 2
                if path[line[middle]][end] == token_here:
                    low_end = middle + 1
                else:
                    high_end = middle
            stop = low_end
            stack.append((at, stop, end, shared, alive))
            at = stop
    return label


def similar_components(docs: DataFrame, similarity: Similarity = Similarity(), doc_id: str = "doc_id", text: str = "text",
                       per_bucket: int = 32_000_000, per_task: int = 4096) -> DataFrame:
    """Per document doc_id, ``n_shingles``, and ``component_id``: the smallest id that links of similar sets lead to.

    Documents with equal sets are one set from the start, and :func:`measured_sets` rules out those that
    nothing can be linked with. Sets with a common signature are candidates; whole groups of candidates
    meet in tasks of about ``per_task`` sets, where :func:`trie_join` decides. A larger group is cut into
    blocks, and every two blocks meet. No link is lost. A document without words, or with a null text, is
    linked with nothing.

    Lists that grow with the documents are joined by sorting, whatever their size: none is gathered to be broadcast.
    """
    inner = identified(docs, doc_id, text)
    members = stash(measured_sets(inner, similarity, shards_for(total_bytes(inner), per_bucket)), "members")
    one_each = members.where("candidate").groupBy("node").agg(F.min("doc").alias("doc"))
    texts = stash(inner.join(one_each.hint("merge"), "doc"), "texts")
    groups = components(candidate_links(texts, similarity, shards_for(total_bytes(texts), per_bucket)))
    blocks = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / per_task).cast("int").alias("_blocks"))
    # Only large groups are listed, one row for thousands of sets, so that no group is gathered to learn its size.
    large = stash(blocks.where("_blocks > 1"), "large-groups")
    groups = stash(groups.join(large, "component", "left").fillna(1, ["_blocks"]), "groups")
    tasks = shards_for(groups.count(), per_task)
    block = F.pmod(F.xxhash64("node"), F.col("_blocks"))
    # Two blocks in one task also meet themselves there.
    others = F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda i: i != block)
    pairs = F.transform(others, lambda i: F.concat_ws("-", F.col("component"), F.least(i, block), F.greatest(i, block)))
    chosen = groups.select("node", F.when(F.col("_blocks") == 1, F.array(
        F.pmod(F.xxhash64("component"), F.lit(tasks)).cast("string"))).otherwise(pairs).alias("tasks"))

    def gather(batches):
        for batch in batches:
            texts, nodes, sets = batch.column("text").to_pylist(), batch.column("node").to_pylist(), []
            for _, part in text_slices(texts, texts):
                sets += shingle_sets(part, similarity.n)
            # Another row with the same id can have another text.
            own = [i for i, (s, node) in enumerate(zip(sets, nodes)) if len(s) and set_hash(s) == node]
            yield pa.RecordBatch.from_arrays([
                batch.column("tasks").take(pa.array(own, pa.int64())), pa.array([nodes[i] for i in own], pa.int64()),
                pa.array([sets[i].tobytes() for i in own], pa.binary())], ["tasks", "node", "shingles"])

    def link(table: pa.Table) -> pa.Table:
        known = dict(zip(table.column("node").to_pylist(), table.column("shingles").to_pylist()))
        nodes = np.array(sorted(known), np.int64)
        label = trie_join([np.frombuffer(known[x], np.uint64) for x in nodes.tolist()], similarity)
        other = np.flatnonzero(label != np.arange(len(nodes)))
        return pa.table({"a": pa.array(nodes[other], pa.int64()), "b": pa.array(nodes[label[other]], pa.int64())})

    sets = texts.join(chosen.hint("merge"), "node").select("text", "node", "tasks").mapInArrow(gather, "tasks array<string>, node long, shingles binary")
    links = sets.select(F.explode("tasks").alias("task"), "node", "shingles").groupBy("task").applyInArrow(link, "a long, b long")
    labelled = members.join(components(links).hint("merge"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("doc").alias("_first"))
    ids = labelled.join(smallest.hint("merge"), "component", "left").select("doc", "n_shingles", F.coalesce("_first", "doc").alias("component_id"))
    null = lambda c: F.when(F.col(c) != -2 ** 63, F.col(c))
    return ids.select(null("doc").alias("doc_id"), "n_shingles", null("component_id").alias("component_id"))


def one_of_similar(docs: DataFrame, similarity: Similarity = Similarity(), most_broadcast: int = 500_000) -> DataFrame:
    """The documents, with one row alone, that with the smallest id, of each group of :func:`similar_components`.

    A null id comes after all others. Where ids are null or come back, rows are numbered by id first, so every
    row is a document of its own and one of equal rows stays. Documents without words all stay.
    Up to ``most_broadcast`` ids of rows that go are sent to every task, at about 64 bytes each.
    """
    rows, key = docs, "doc_id"
    if not docs.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1 or doc_id is null").isEmpty():
        # Stored, so that a row keeps its number.
        order = F.col(key).asc_nulls_last(), F.xxhash64(*docs.columns)
        rows, key = stash(docs.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()), "numbered"), "_row"
    groups = similar_components(rows, similarity, doc_id=key)
    others = stash(groups.where("component_id < doc_id").select(F.col("doc_id").alias(key)), "similar")
    # A short list reaches every task and no text is moved. A longer one would fill the driver's memory.
    others = others.hint("broadcast" if others.count() <= most_broadcast else "merge")
    return rows.join(others, key, "left_anti").select(docs.columns)
