"""Mixes sources to target weights by thresholds on a hash, in DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmart.llm.common import WORD_PATTERN
from panelmart.session import stash

#: Bits of the hash that one histogram resolves, and the histograms until its 60 bits are used.
BITS, LEVELS = 12, 5


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """Per source its ``source_size`` and ``target`` size.

    Sources in code point order, null last, take ``weights`` in turn and share ``budget`` times
    all sizes. A target stops at ``most_repeats`` times its source's size; what is over goes to
    the others by weight. That settles where every target is the lesser of its limit and one
    common level times its weight, so the level is found from running sums over the sources
    (one row each) without repeating the sharing.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limit = F.col("source_size") * float(most_repeats)
    weighed = by_source.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1))
    weighed = weighed.withColumn("_limit", limit).withColumn("_fill", limit / F.col("_weight"))
    order = Window.orderBy("_fill", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) * float(budget)
    level = (total - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(onwards)
    # The level is that of the first source which it does not fill; if all fill, all stop at their limits.
    levels = weighed.withColumn("_level", level).withColumn(
        "_common", F.min(F.when(F.col("_level") <= F.col("_fill"), F.struct("_fill", "_level"))).over(
            order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))["_level"])
    return levels.select("source", "source_size",
                         F.coalesce(F.least("_limit", F.col("_common") * F.col("_weight")), F.col("_limit")).alias("target"))


def _digit(level: int) -> Column:
    """The hash's ``level``-th group of bits, the highest first."""
    return F.shiftrightunsigned("_hash", 64 - BITS * (level + 1)).bitwiseAND(2 ** BITS - 1).cast("int")


def thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the hash prefix below which documents' sizes sum to about its ``_budget``.

    A histogram of sizes per source and bucket shows in which bucket the running sum passes the
    budget; the next histogram covers that bucket alone, in finer buckets. The last boundary
    bucket holds a 2^-60 share of the hashes: in effect one document, taken if that comes nearer.
    """
    found = budgets.select("source", "_budget", F.lit(0).cast("long").alias("_prefix"))
    for level in range(LEVELS):
        inside = sizes
        if level:
            bounds = found.select(F.col("source").alias("_of"), "_prefix")
            at = F.shiftrightunsigned("_hash", 64 - BITS * level)
            inside = sizes.join(bounds, F.col("source").eqNullSafe(F.col("_of")) & (at == F.col("_prefix"))).drop("_of", "_prefix")
        histogram = inside.groupBy("source", _digit(level).alias("_bucket")).agg(F.sum("size").alias("_size"))
        up_to = Window.partitionBy("source").orderBy("_bucket")
        sums = histogram.withColumn("_sum", F.sum("_size").over(up_to)).select(
            F.col("source").alias("_of"), "_bucket", "_size", "_sum")
        joined = found.join(sums, F.col("source").eqNullSafe(F.col("_of")), "left")
        below = F.col("_sum") <= F.col("_budget")
        if level == LEVELS - 1:
            below = F.col("_sum") - F.col("_size") / 2 <= F.col("_budget")
        found = joined.groupBy("source", "_budget", "_prefix").agg(
            F.coalesce(F.max(F.when(below, F.col("_sum"))), F.lit(0)).alias("_under"),
            F.min(F.when(~below, F.col("_bucket"))).alias("_next")).select(
            "source", (F.col("_budget") - F.col("_under")).alias("_budget"),
            # Without a bucket over the budget all are taken: the prefix after the last one.
            (F.col("_prefix") * 2 ** BITS + F.coalesce("_next", F.lit(2 ** BITS - 1))).alias("_prefix"))
        found = stash(found, "thresholds")
    return found.select("source", "_prefix")


def _sized(docs: DataFrame, doc_id: str, source: str, text: str, seed: int) -> dict[str, Column]:
    words = F.regexp_count(F.col(text), F.lit(WORD_PATTERN))
    return {"doc_id": F.col(doc_id), "source": F.col(source), "size": F.coalesce(words, F.lit(0)).cast("long"),
            "_hash": F.xxhash64(F.col(doc_id), F.lit(seed))}


def _plan(sizes: DataFrame, weights, budget, most_repeats) -> DataFrame:
    """Per source its size and target, how often it is taken whole, and the hash prefix below which documents come once more."""
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = stash(source_targets(sizes, weights, budget, most_repeats).withColumn("_times", times), "targets")
    budgets = targets.withColumn("_budget", F.col("target") - F.col("_times") * F.col("source_size"))
    limits = thresholds(sizes, budgets).withColumnRenamed("source", "_of")
    plan = targets.join(limits, F.col("source").eqNullSafe(F.col("_of"))).drop("_of").withColumnRenamed("source", "_from")
    return stash(plan, "plan")  # one row per source: small enough to reach every task, or else joined by shuffle


def _repeats() -> Column:
    return (F.col("_times") + (F.shiftrightunsigned("_hash", 64 - BITS * LEVELS) < F.col("_prefix")).cast("int")).cast("int")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5, most_repeats: float = 2.0,
                doc_id: str = "doc_id", source: str = "source", text: str = "text", seed: int = 17) -> DataFrame:
    """How many words of every document a mix with target weights takes.

    Returns doc_id, ``size`` (its words; a null text has none), ``source_size``, ``target`` (see
    :func:`source_targets`) and ``taken``. A source whose target is f times its size takes every
    document floor(f) times, and once more those whose hash is under its threshold. So the choice
    is the same in every run, repeated rows are treated alike, and a larger target only adds.
    A null source is a source. An empty table gives an empty result.
    """
    sizes = stash(docs.select(*[c.alias(n) for n, c in _sized(docs, doc_id, source, text, seed).items()]), "sizes")
    plan = _plan(sizes, weights, budget, most_repeats)
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("_from"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _repeats()).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5, most_repeats: float = 2.0,
                    doc_id: str = "doc_id", source: str = "source", text: str = "text", seed: int = 17) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix_sources` takes it, whatever their other columns are called."""
    measures = _sized(docs, doc_id, source, text, seed)
    plan = _plan(stash(docs.select(*[c.alias(n) for n, c in measures.items()]), "sizes"), weights, budget, most_repeats)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), measures["source"].alias("_source"),
                        measures["_hash"].alias("_hash"))
    return (whole.join(plan, F.col("_source").eqNullSafe(F.col("_from"))).withColumn("_copies", _repeats()).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*"))
