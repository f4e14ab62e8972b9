"""Panel operators: offsets in rows and in periods, latest row per entity, scaling, ranking.

Windows are always partitioned by the entity, whose rows are bounded by the
number of periods, so no window ever needs the whole table in one task.
Whole-table extents for min-max scaling are scalar subqueries: Spark computes
the one-row aggregate once, with partial aggregation, and substitutes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmart.session import stash


def lag_rows(df: DataFrame, key: str, period: str, col: str, n: int, alias: str) -> DataFrame:
    """The value ``n`` rows earlier in the entity's period order (gaps skipped)."""
    w = Window.partitionBy(key).orderBy(period)
    return df.withColumn(alias, F.lag(col, n).over(w))


def value_at_offset(df: DataFrame, key: str, period: str, col: str, n: int, alias: str) -> DataFrame:
    """The value at exactly ``period - n`` of the same entity; NULL when that period has no row."""
    w = Window.partitionBy(key).orderBy(F.col(period).cast("int")).rangeBetween(-n, -n)
    return df.withColumn(alias, F.first(col).over(w))


def latest_per_entity(df: DataFrame, key: str, period: str) -> DataFrame:
    """Each entity's row at its greatest period, whatever its values."""
    others = [c for c in df.columns if c != key]
    packed = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(period)).alias("_latest"))
    return packed.select(key, *[F.col(f"_latest.{c}").alias(c) for c in others])


def extents(df: DataFrame, col: Column | str) -> tuple[Column, Column]:
    """Whole-table minimum and maximum of ``col`` as scalar-subquery columns (NULLs ignored)."""
    c = F.col(col) if isinstance(col, str) else col
    row = df.select(F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias("e")).scalar()
    return row.getField("lo"), row.getField("hi")


def minmax(x: Column, lo: Column, hi: Column, on_constant: Column | None = None) -> Column:
    """``(x - lo) / (hi - lo)`` as a double; ``on_constant`` (default NULL) when ``hi == lo``."""
    x, lo, hi = x.cast("double"), lo.cast("double"), hi.cast("double")
    scaled = F.when(hi != lo, (x - lo) / (hi - lo))
    return scaled if on_constant is None else scaled.otherwise(F.when(x.isNotNull(), on_constant))


def ranked(df: DataFrame, score: str, key: str, places: int = 9) -> list[Column]:
    """Ordering for rankings: score descending, equal to ``places`` decimals broken by key ascending."""
    scaled = F.rint(F.col(score) * F.lit(float(10**places)))
    return [scaled.desc_nulls_last(), F.col(key).asc()]


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position 1..k.

    Spark plans the limit as a distributed partial top-k; only ``k`` rows meet
    in the final task, where they are numbered.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group with their position.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a large group sends at most ``k`` rows per task.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Positions 1..n over the whole table without gathering it in one task."""
    return rank_within_groups(df, [], order, rank_col)


def rank_within_groups(df: DataFrame, group, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Positions 1..n inside every group (or the whole table when ``group`` is empty), no limit.

    A group may hold most of the table, so no group is ever sorted in one task.
    The rows are range-partitioned and sorted by group and ``order`` and stored,
    so each partition holds contiguous slices of the groups' orders. Row counts
    per group and partition (at most groups + partitions small rows) give each
    slice's offset inside its group, and a row's position is that offset plus
    its index inside the slice. ``order`` must be a total order within a group
    (end it with a unique key); group keys are compared NULL-safe.
    """
    group = [group] if isinstance(group, str) else list(group)
    tagged = (
        df.orderBy(*[F.col(g).asc_nulls_first() for g in group], *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = stash(tagged, "ranked")
    counts = tagged.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = (Window.partitionBy(*group) if group else Window).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], F.col("_pid").alias("_opid"), "_first",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"),
    )
    on = F.col("_pid") == F.col("_opid")
    for i, g in enumerate(group):
        on = on & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    # One row per group slice of a partition: AQE broadcasts it when its measured size allows.
    out = tagged.join(offsets, on)
    position = F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return out.withColumn(rank_col, position.cast("int")).drop(
        "_pid", "_opid", "_mid", "_offset", "_first", *[f"_g{i}" for i in range(len(group))]
    )
