"""Assigns rows to shards by a hierarchical weighted hash tree, in DataFrame functions alone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmart.llm.common import shards_for, text_bytes
from panelmart.session import stash


@dataclass(frozen=True)
class Shard:
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class HashTree:
    """Regions of racks of shards, as nested tuples. A node weighs as much as the shards below it."""

    regions: tuple[tuple[tuple[Shard, ...], ...], ...]

    @classmethod
    def even(cls, shards: int, per_rack: int = 4, racks: int = 3) -> HashTree:
        """``shards`` equal shards, ``per_rack`` to a rack and ``racks`` to a region."""
        all_racks = [tuple(Shard(i) for i in range(a, min(a + per_rack, shards))) for a in range(0, shards, per_rack)]
        return cls(tuple(tuple(all_racks[a:a + racks]) for a in range(0, len(all_racks), racks)))

    def grown(self, weight: float = 1.0) -> HashTree:
        """With one more shard, as a region of its own: rows then move only into it."""
        return HashTree((*self.regions, ((Shard(self.size, weight),),)))

    @property
    def size(self) -> int:
        return sum(len(rack) for region in self.regions for rack in region)


def _draw(key: Column, level: str, path: Column, index: int, weight: float) -> Column:
    """The node's draw for a key: exponential with rate ``weight``, so the smallest falls in proportion to weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), path, F.lit(index)), 11) + 0.5) / float(2 ** 53)
    return -F.log(uniform) / weight


def _smallest(key: Column, level: str, path: Column, weights: list[float]) -> Column:
    """The index of the child with the smallest draw; children without weight get no row."""
    draws = [F.struct(_draw(key, level, path, i, w).alias("draw"), F.lit(i).alias("at")) for i, w in enumerate(weights) if w > 0]
    return F.array_min(F.array(*draws))["at"]


def _per_node(path: Column, options: list[Column]) -> Column:
    """``options[i]`` where ``path`` is i."""
    chosen = F.when(path == 0, options[0])
    for i, option in enumerate(options[1:], 1):
        chosen = chosen.when(path == i, option)
    return chosen


def place(rows: DataFrame, key: Column, tree: HashTree, name: str = "shard") -> DataFrame:
    """``rows`` with the shard number that the tree gives ``key``.

    A row descends region, rack and shard, each time to the child whose weighted draw is the
    smallest. Draws depend on the key and the place in the tree alone: a new weight moves rows
    only into or out of the subtrees that hold it, never between two others. A null key is a
    key like any other. Work per row grows with the children met, not with all shards.
    """
    weight = lambda shards: sum(s.weight for s in shards)
    root = F.lit(0)
    out = rows.withColumn("_region", _smallest(key, "region", root, [sum(map(weight, r)) for r in tree.regions]))
    region = F.col("_region")
    out = out.withColumn("_rack", _per_node(region, [_smallest(key, "rack", region, list(map(weight, r))) for r in tree.regions]))
    rack = region * 1024 + F.col("_rack")
    shards = [_per_node(F.col("_rack"), [
        F.element_at(F.array(*[F.lit(s.number) for s in k]), _smallest(key, "shard", rack, [s.weight for s in k]) + 1) for k in r
    ]) for r in tree.regions]
    return out.withColumn(name, _per_node(region, shards)).drop("_region", "_rack")


def number_within(rows: DataFrame, group: str, order: str, name: str = "slot", per_block: int = 100_000) -> DataFrame:
    """``rows`` with a gapless number from 0 within each ``group``, whatever its size.

    Rows of a group are numbered in blocks by hash and each block starts after those before
    it, so no task sorts a whole group. ``rows`` should be stored: it is read three times.
    """
    blocks = shards_for(rows.count(), per_block)
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(order), F.lit(blocks)))
    ahead = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col(group).alias("_group"), F.col("_block").alias("_at"), F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_start"))
    numbered = rows.withColumn("_row", F.row_number().over(Window.partitionBy(group, "_block").orderBy(order)))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_at"))
    return numbered.join(starts, same).withColumn(name, (F.col("_start") + F.col("_row") - 1).cast("long")).drop(
        "_block", "_group", "_at", "_start", "_row", "_n")


def shard_documents(docs: DataFrame, tree: HashTree, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's shard, its slot there, and its shard in the tree grown by one.

    ``size`` is the UTF-8 length of the text plus 8 for the id, and ``text_crc32`` its checksum;
    a null text is empty. Repeated rows go to one shard, each with its own slot.
    """
    content = text_bytes(text)
    sized = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(content) + 8).cast("long").alias("size"),
                        F.crc32(content).alias("text_crc32"), F.lit("key").alias("law"))
    placed = place(place(sized, F.col("doc_id"), tree), F.col("doc_id"), tree.grown(), "grown_shard")
    return number_within(stash(placed, "placed"), "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
