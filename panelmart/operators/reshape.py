"""Reshaping raw sources into the star: pivots, unpivots and first-wins deduplication.

The measure fact is built in two aggregation steps. Observations are first summed
per *raw name*, year and attribute; only that much smaller result is joined to
the name-to-code mapping and pivoted per code and year. A dominant entity with a
third of all rows therefore never meets a join or a single task: partial
aggregation collapses its rows inside every scan task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.sources.contracts import period_columns

# The six kept attributes (source spelling) and their fact column names.
KEPT_ATTRIBUTES = {
    "Production": "production_kg",
    "Imports": "imports_kg",
    "Exports": "exports_kg",
    "Domestic Consumption": "domestic_consumption_kg",
    "Beginning Stocks": "beginning_stocks_kg",
    "Ending Stocks": "ending_stocks_kg",
}
# Thousands of 60 kg bags to kilograms.
BAG_UNIT_KG = 60_000
MEASURE_TYPE = "decimal(24,4)"
# Kilograms per unit of each reported unit of measure.
UNIT_KG = {
    "(1000 60 KG BAGS)": 60_000,
    "(60 KG BAGS)": 60,
    "(1000 MT)": 1_000_000,
}
DEFAULT_UNIT = "(1000 60 KG BAGS)"
MEASURES = tuple(KEPT_ATTRIBUTES.values())


def dedupe_first(df: DataFrame, keys, order: str) -> DataFrame:
    """Keep the row with the smallest ``order`` per key (first line wins)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys]
    packed = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order)).alias("_first"))
    return packed.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others]).select(*df.columns)


def kept_observations(observations: DataFrame, attributes=KEPT_ATTRIBUTES) -> DataFrame:
    """Observations the fact uses: a year and one of the kept attributes (exact spelling)."""
    return observations.where(
        F.col("market_year").isNotNull() & F.col("attribute_description").isin(*attributes)
    )


def attach_key(df: DataFrame, mapping: DataFrame, name_col: str = "country_name") -> DataFrame:
    """Attach the resolved code by raw name; names without a code (excluded) drop out."""
    m = mapping.select(F.col("source_name").alias(name_col), "iso3")
    return df.join(m, name_col, "inner")


def pivot_sum(long: DataFrame, keys, attr: str, value: str, mapping: dict, out_type: str, factor=None) -> DataFrame:
    """Long to wide with one conditional sum per listed attribute.

    A cell with no row is NULL; rows whose value is NULL count as 0, so a cell
    whose rows are all blank is 0. One aggregation, one shuffle, no pivot-value
    discovery job.
    """
    aggs = []
    for attribute, col in mapping.items():
        s = F.sum(F.when(F.col(attr) == attribute, F.coalesce(F.col(value), F.lit(0))))
        if factor is not None:
            s = s * F.lit(factor)
        aggs.append(s.cast(out_type).alias(col))
    return long.groupBy(*keys).agg(*aggs)


def build_measure_fact(
    observations: DataFrame,
    mapping: DataFrame,
    attributes=KEPT_ATTRIBUTES,
    factor: int = BAG_UNIT_KG,
) -> DataFrame:
    """One row per code and market year with the kept measures in kilograms.

    Copies, reporting areas and several names of one code all add up; the unit
    column is not consulted and years are not range-checked here.
    """
    kept = kept_observations(observations, attributes)
    per_name = kept.groupBy("country_name", "market_year", "attribute_description").agg(
        F.sum(F.coalesce(F.col("value"), F.lit(0))).alias("value")
    )
    keyed = attach_key(per_name, mapping)
    fact = pivot_sum(keyed, ["iso3", "market_year"], "attribute_description", "value", attributes, MEASURE_TYPE, factor)
    return fact.select(F.col("iso3"), F.col("market_year").cast("smallint").alias("market_year"), *attributes.values())


def stage_long(observations: DataFrame, mapping: DataFrame, attributes=KEPT_ATTRIBUTES, factor: int = BAG_UNIT_KG) -> DataFrame:
    """The resolved long form in kilograms, copies included, before pivoting."""
    kept = kept_observations(observations, attributes)
    keyed = kept.join(mapping.select(F.col("source_name").alias("country_name"), "iso3"), "country_name", "inner")
    return keyed.select(
        "iso3",
        F.col("country_name").alias("source_name"),
        "market_year",
        "attribute_description",
        "reporting_area",
        (F.col("value") * F.lit(factor)).cast(MEASURE_TYPE).alias("value_kg"),
        "load_batch",
    )


def build_dimension(spine: DataFrame, codes: DataFrame) -> DataFrame:
    """The spine cut to ``codes``, one row per code, the first spine line winning."""
    kept = spine.join(codes.select("iso3"), "iso3", "left_semi")
    first = dedupe_first(kept.select("iso3", "line_no", "country_name", "iso2", "continent", "region"), "iso3", "line_no")
    return first.select("iso3", "country_name", "iso2", "continent", "region")


def unpivot_periods(wide: DataFrame, id_col: str = "country_code", pattern: str = r"^y?(\d{4})$") -> DataFrame:
    """Wide to long: one row per row and period column with a value.

    The period is the four digits of the column name; the head count is truncated
    toward zero. NULL (and NaN) cells give no row.
    """
    periods = period_columns(wide, pattern)
    long = wide.select(id_col, *[F.col(f"`{c}`") for c in periods]).unpivot([id_col], [F.col(f"`{c}`") for c in periods], "period", "cell")
    present = long.where(F.col("cell").isNotNull() & ~F.isnan(F.col("cell").cast("double")))
    return present.select(
        F.col(id_col),
        F.regexp_extract(F.col("period"), r"(\d{4})", 1).cast("smallint").alias("year"),
        F.col("cell").cast("double").cast("bigint").alias("population"),
    )


def build_period_fact(wide: DataFrame, codes: DataFrame, id_col: str = "country_code") -> DataFrame:
    """Population per resolved code and year; aggregates and unused codes are absent."""
    kept = wide.join(codes.select(F.col("iso3").alias(id_col)), id_col, "left_semi")
    return unpivot_periods(kept, id_col).withColumnRenamed(id_col, "iso3")


class UnknownUnitError(ValueError):
    """Observations carry a unit of measure with no known conversion."""


def build_unit_aware_fact(
    observations: DataFrame,
    mapping: DataFrame,
    attributes=KEPT_ATTRIBUTES,
    unit_kg: dict = UNIT_KG,
    default_unit: str = DEFAULT_UNIT,
) -> DataFrame:
    """The measure fact with every observation converted by its own unit.

    A NULL unit is taken as ``default_unit``. Any other unit without a factor
    stops the build, naming the units, because converting it would be a guess.
    """
    kept = kept_observations(observations, attributes)
    unit = F.coalesce(F.col("unit_description"), F.lit(default_unit))
    unknown = kept.where(~unit.isin(*unit_kg)).select(unit.alias("unit")).distinct().orderBy("unit").collect()
    if unknown:
        raise UnknownUnitError("no conversion for unit(s): " + ", ".join(repr(r["unit"]) for r in unknown))
    factor = None
    for name, kg in unit_kg.items():
        factor = (F.when(unit == name, F.lit(kg)) if factor is None else factor.when(unit == name, F.lit(kg)))
    value_kg = F.coalesce(F.col("value"), F.lit(0)) * factor.cast("decimal(12,0)")
    per_name = kept.groupBy("country_name", "market_year", "attribute_description").agg(F.sum(value_kg).alias("value"))
    keyed = attach_key(per_name, mapping)
    fact = pivot_sum(keyed, ["iso3", "market_year"], "attribute_description", "value", attributes, MEASURE_TYPE)
    return fact.select(F.col("iso3"), F.col("market_year").cast("smallint").alias("market_year"), *attributes.values())
