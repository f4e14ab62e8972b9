"""Constraints as data-quality queries, and the gate that stops a build on a violation.

Parquet enforces no key, reference or range constraint, so each check is a query
returning its violations (or a fixed set of counters). Row rules of one table
fold into a single aggregate, so a table is scanned once however many rules it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.session import stash, stored_at

YEAR_RANGE = (1960, 2035)


class ConstraintError(RuntimeError):
    """A built table breaks a constraint; nothing was published. ``path`` holds the violating rows, if any were stored."""

    def __init__(self, message: str, path: str | None = None):
        super().__init__(message)
        self.path = path


def check_primary_key(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Key values that repeat or have a NULL part, per table.

    ``tables`` maps a table name to its DataFrame and key columns. The key value
    is the parts as strings joined with ``|``, a NULL part as the empty string.
    """
    parts = []
    for name, (df, keys) in tables.items():
        has_null = F.lit(False)
        for k in keys:
            has_null = has_null | F.col(k).isNull()
        key_value = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        grouped = df.groupBy(key_value.alias("key_value")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.bool_or(has_null).alias("has_null")
        )
        parts.append(
            grouped.where((F.col("n_rows") > 1) | F.col("has_null")).select(
                F.lit(name).alias("table_name"), "key_value", "n_rows"
            )
        )
    return _union(parts)


def check_foreign_key(facts: dict[str, DataFrame], dim: DataFrame, key: str = "iso3") -> DataFrame:
    """Fact rows whose non-NULL key is missing from the dimension, counted per table and key."""
    keys = dim.select(key).distinct()
    parts = []
    for name, fact in facts.items():
        orphans = fact.where(F.col(key).isNotNull()).join(keys, key, "left_anti")
        parts.append(
            orphans.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), key, "n_rows"
            )
        )
    return _union(parts)


def _counters(df: DataFrame, table: str, label: str, counters: list[tuple[str, object]], value_col: str) -> DataFrame:
    """One aggregate over ``df`` giving one row per named counter."""
    row = df.agg(*[F.count_if(cond).alias(f"_c{i}") for i, (_, cond) in enumerate(counters)])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias(label), F.col(f"_c{i}").alias(value_col)) for i, (n, _) in enumerate(counters)])
    )
    return row.select(stacked.alias("s")).select(
        F.lit(table).alias("table_name"), F.col(f"s.{label}").alias(label), F.col(f"s.{value_col}").cast("bigint").alias(value_col)
    )


def check_not_null(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """NULL counts of the required columns, one row per column (0 when none)."""
    return _union([
        _counters(df, name, "column_name", [(c, F.col(c).isNull()) for c in cols], "null_count")
        for name, (df, cols) in tables.items()
    ])


def check_rules(tables: dict[str, tuple[DataFrame, list[tuple[str, object]]]]) -> DataFrame:
    """Violations per named rule; a rule is a boolean column, and a NULL result passes."""
    return _union([
        _counters(df, name, "rule", [(r, ~F.coalesce(cond, F.lit(True))) for r, cond in rules], "violations")
        for name, (df, rules) in tables.items()
    ])


def year_between(col: str, lo: int = YEAR_RANGE[0], hi: int = YEAR_RANGE[1]):
    return F.col(col).between(lo, hi)


def non_negative(col: str):
    return F.col(col) >= 0


def fits_width(col: str, width: int):
    """Characters (not bytes) at most ``width``."""
    return F.length(F.col(col)) <= width


def fits_integer(df: DataFrame, col: str, bits: int):
    """A whole number inside the signed ``bits``-bit range."""
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        width = {T.ByteType: 8, T.ShortType: 16, T.IntegerType: 32, T.LongType: 64}[type(dtype)]
        return F.lit(True) if width <= bits else c.between(lo, hi)
    as_dec = c.cast("decimal(38,6)")
    return (as_dec == F.floor(as_dec)) & as_dec.between(lo, hi)


def check_types(tables: dict[str, tuple[DataFrame, list[tuple[str, object]]]]) -> DataFrame:
    """Violations of width and integer-range checks; NULLs pass."""
    return _union([
        _counters(df, name, "check", [(n, ~F.coalesce(cond, F.lit(True))) for n, cond in checks], "violations")
        for name, (df, checks) in tables.items()
    ])


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table, all rows included."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ])


def check_magnitude(trend: DataFrame, year: int, lo: float, hi: float) -> DataFrame:
    """One row: the world consumption of ``year`` and whether it lies within ``[lo, hi]``."""
    spark = trend.sparkSession
    wanted = spark.range(1).select(F.lit(year).cast("smallint").alias("year"))
    value = wanted.join(trend.select("year", "world_consumption_kg"), "year", "left")
    v = F.col("world_consumption_kg")
    passed = F.coalesce((v >= F.lit(lo)) & (v <= F.lit(hi)), F.lit(False))
    return value.select(
        "year", v.cast("decimal(38,4)").alias("world_consumption_kg"),
        F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi"), passed.alias("passed"),
    )


def assert_no_violations(checks: dict[str, DataFrame], shown: int = 20) -> None:
    """Raise when any violation report has a row or any counter is above zero.

    Every violating row (of a counter report, every counter above zero) is stored
    as text at the error's ``path``. The message counts them per report and shows
    the first ``shown`` of each in text order.
    """
    parts = []
    for name, df in checks.items():
        count_col = next((c for c in ("violations", "null_count") if c in df.columns), None)
        bad = df.where(F.col(count_col) > 0) if count_col else df
        text = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
        parts.append(bad.select(F.lit(name).alias("report"), text.alias("row")))
    found = stash(_union(parts), "violations")
    totals = {r["report"]: r["n"] for r in found.groupBy("report").agg(F.count(F.lit(1)).alias("n")).collect()}
    if totals:
        detail = []
        for name in sorted(totals):
            rows = found.where(F.col("report") == name).orderBy("row").limit(shown).collect()
            detail.append(f"{name} ({totals[name]}): " + "; ".join(r["row"] for r in rows))
        path = stored_at(found)
        raise ConstraintError(f"constraint checks failed, nothing published; all rows are in {path}: " + " | ".join(detail), path)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
