"""Profiling the raw sources before they are joined.

These queries answer the questions one asks of a new panel source: how big is
it, which entities, years, units and attributes does it hold, is its own code
column a usable join key, which names already match the spine, which rows are
not entities at all, and which names of one entity overlap in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.operators.quality import ConstraintError
from panelmart.operators.reshape import BAG_UNIT_KG, KEPT_ATTRIBUTES


def profile_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and column names (stored order) per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows",
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_panel(obs: DataFrame) -> DataFrame:
    """One row: rows, distinct names and codes, year range, sorted units and attributes."""
    return obs.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("country_name").alias("n_names"),
        F.count_distinct("country_code").alias("n_codes"),
        F.min("market_year").cast("smallint").alias("min_year"),
        F.max("market_year").cast("smallint").alias("max_year"),
        F.sort_array(F.collect_set("unit_description")).alias("units"),
        F.sort_array(F.collect_set("attribute_description")).alias("attributes"),
    )


def audit_join_key(obs: DataFrame, spine_raw: DataFrame, code: str = "country_code", name: str = "country_name",
                   spine_code: str = "iso2_code", spine_label: str = "label_en") -> DataFrame:
    """Tests the source's own code column as a join key to the spine.

    Distinct (code, name) pairs are left-joined to the spine on the code, two
    NULLs matching. A pair is correct only when a line matched and the
    lower-cased names agree (no other normalisation).
    """
    pairs = obs.select(F.col(code).alias("country_code"), F.col(name).alias("country_name")).distinct()
    spine = spine_raw.select(
        F.col(spine_code).alias("_code"), F.col("line_no").alias("spine_line_no"),
        F.col("iso3_code").alias("spine_iso3"), F.col(spine_label).alias("spine_label"),
    )
    joined = pairs.join(spine, pairs["country_code"].eqNullSafe(spine["_code"]), "left")
    correct = F.col("spine_line_no").isNotNull() & F.coalesce(
        F.lower(F.col("country_name")) == F.lower(F.col("spine_label")), F.lit(False)
    )
    return joined.select("country_code", "country_name", "spine_line_no", "spine_iso3", "spine_label", correct.alias("correct"))


def join_key_quality(obs: DataFrame, spine_raw: DataFrame, code: str = "country_code", name: str = "country_name",
                     spine_code: str = "iso2_code", spine_label: str = "label_en") -> DataFrame:
    """One row: how many rows :func:`audit_join_key` has (``n``), and how many of them are correct (``ok``).

    Rows are counted per code and multiplied, so names and lines that share a missing code are never paired.
    """
    pairs = obs.select(F.col(code).alias("code"), F.lower(F.col(name)).alias("label"), F.col(name)).distinct()
    lines = spine_raw.select(F.col(spine_code).alias("_code"), F.lower(F.col(spine_label)).alias("_label"))
    per_code = pairs.groupBy("code").agg(F.count(F.lit(1)).alias("names"))
    matching = lines.groupBy("_code").agg(F.count(F.lit(1)).alias("lines"))
    n = per_code.join(matching, F.col("code").eqNullSafe(F.col("_code")), "left").agg(
        F.coalesce(F.sum(F.col("names") * F.coalesce("lines", F.lit(1))), F.lit(0)).alias("n"))
    right = pairs.join(lines, F.col("code").eqNullSafe(F.col("_code")) & (F.col("label") == F.col("_label")))
    return n.select(right.select(F.count(F.lit(1))).scalar().alias("ok"), "n")


def find_non_members(population: DataFrame, spine_raw: DataFrame) -> DataFrame:
    """Population rows whose code is not a spine code, such as world and income-group totals."""
    codes = spine_raw.select(F.col("iso3_code").alias("country_code"))
    return population.join(codes, "country_code", "left_anti").select("country_code", "country_name")


def key_difference(spine_raw: DataFrame, population: DataFrame) -> DataFrame:
    """Distinct spine codes without any population row."""
    return spine_raw.select(F.col("iso3_code").alias("iso3")).subtract(
        population.select(F.col("country_code").alias("iso3"))
    )


def name_spans(obs: DataFrame) -> DataFrame:
    """First and last non-NULL year and row count per raw name."""
    return obs.groupBy(F.col("country_name").alias("source_name")).agg(
        F.min("market_year").cast("smallint").alias("first_year"),
        F.max("market_year").cast("smallint").alias("last_year"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def names_containing(obs: DataFrame, pattern: str) -> DataFrame:
    """Raw names containing ``pattern`` (case-sensitive literal), with their year spans."""
    return name_spans(obs.where(F.col("country_name").contains(pattern)))


def alias_spans(obs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Year span of every resolved raw name, flagging names of one code whose spans overlap.

    Overlap is found without pairing names: with the names of a code ordered by
    first year, a name overlaps an earlier one exactly when the greatest last
    year before it reaches its first year, and a later one exactly when the
    smallest first year after it is within its span.
    """
    dated = obs.where(F.col("market_year").isNotNull())
    spans = name_spans(dated).join(mapping.select("source_name", "iso3"), "source_name", "inner")
    w = Window.partitionBy("iso3").orderBy("first_year", "source_name")
    before = F.max("last_year").over(w.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min("first_year").over(w.rowsBetween(1, Window.unboundedFollowing))
    overlaps = F.coalesce(before >= F.col("first_year"), F.lit(False)) | F.coalesce(after <= F.col("last_year"), F.lit(False))
    return spans.select("iso3", "source_name", "first_year", "last_year", "n_rows", overlaps.alias("overlaps"))


DUPLICATE_COLUMNS = (
    "country_code", "country_name", "market_year", "attribute_description", "unit_description", "value", "reporting_area",
)


def _copies_per_load(obs: DataFrame) -> DataFrame:
    """Rows of every group of identical observations per load.

    Dealt by the group's columns, so that totals over its loads need no second shuffle.
    """
    return obs.select(*DUPLICATE_COLUMNS, "load_batch").repartition(*DUPLICATE_COLUMNS).groupBy(
        *DUPLICATE_COLUMNS, "load_batch").agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_source_rows(obs: DataFrame) -> DataFrame:
    """Groups of identical observations (NULL equal to NULL) with their row and load counts."""
    return _copies_per_load(obs).groupBy(*DUPLICATE_COLUMNS).agg(
        F.sum("n_rows").alias("n_rows"), F.count("load_batch").alias("n_loads")
    ).where(F.col("n_rows") > 1)


def distinct_observations(obs: DataFrame) -> DataFrame:
    """One row of every group of identical observations, whichever loads sent them; the load is left out."""
    return obs.select(*DUPLICATE_COLUMNS).distinct()


def stale_loads(obs: DataFrame) -> DataFrame:
    """Per load its rows, and those of them that a later load sends again with the same value."""
    later = F.max("load_batch").over(Window.partitionBy(*DUPLICATE_COLUMNS)) > F.col("load_batch")
    return _copies_per_load(obs).withColumn("_resent", later).groupBy("load_batch").agg(
        F.sum("n_rows").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("_resent"), F.col("n_rows"))), F.lit(0)).alias("n_resent"))


def approx_source_profile(obs: DataFrame, relative_sd: float = 0.01, accuracy: int = 10_000) -> DataFrame:
    """Per attribute: exact rows, approximate distinct names and areas, approximate median value.

    HyperLogLog++ at 1% relative standard deviation keeps the counts well within
    5%; the percentile sketch's rank error is ``1 / accuracy`` of the values.
    """
    return obs.groupBy("attribute_description").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("country_name", relative_sd).alias("approx_names"),
        F.approx_count_distinct("reporting_area", relative_sd).alias("approx_areas"),
        F.percentile_approx(F.col("value").cast("double"), 0.5, accuracy).alias("median_value"),
    )


def profile_sketches(obs: DataFrame, precision: int = 14, k: int = 800) -> DataFrame:
    """Per load and attribute: rows, and sketches of its distinct names and areas and of its values.

    Sketches of a few kilobytes each can be stored and merged, so a later load's profile needs no earlier row.
    """
    return obs.groupBy("load_batch", "attribute_description").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_agg("country_name", precision).alias("names"), F.hll_sketch_agg("reporting_area", precision).alias("areas"),
        F.kll_sketch_agg_double(F.col("value").cast("double"), k).alias("values"),
    )


def profile_from_sketches(sketches: DataFrame) -> DataFrame:
    """The columns of :func:`approx_source_profile` from the sketches of any loads: counts within 5 %, the median's rank within 1 %."""
    merged = sketches.groupBy("attribute_description").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("names").alias("names"), F.hll_union_agg("areas").alias("areas"),
        F.kll_merge_agg_double("values").alias("values"))
    return merged.select(
        "attribute_description", "n_rows", F.hll_sketch_estimate("names").alias("approx_names"), F.hll_sketch_estimate("areas").alias("approx_areas"),
        F.when(F.kll_sketch_get_n_double("values") > 0, F.kll_sketch_get_quantile_double("values", F.lit(0.5))).alias("median_value"))


def unit_audit(obs: DataFrame, attributes=KEPT_ATTRIBUTES) -> DataFrame:
    """Kept-attribute observations per unit and attribute, with distinct names."""
    kept = obs.where(F.col("attribute_description").isin(*attributes))
    return kept.groupBy("unit_description", "attribute_description").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("country_name").alias("n_names")
    )


#: What becomes of a source row, in the order in which it is decided.
FATES = ("excluded", "unresolved", "other attribute", "no year", "blank", "counted")


def account_for_rows(observations: DataFrame, resolution: DataFrame, attributes=KEPT_ATTRIBUTES, factor: int = BAG_UNIT_KG) -> DataFrame:
    """Per load, attribute and fate (see ``FATES``): rows and their value in kilograms.

    Rows are counted per name before the names' tiers are joined, so a name with most rows burdens no task.
    """
    counted = observations.groupBy(
        "load_batch", "attribute_description", F.col("country_name").alias("source_name"),
        F.col("market_year").isNull().alias("no_year"), F.col("value").isNull().alias("blank"),
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("value").alias("value"))
    tiers = resolution.select(F.col("source_name").alias("_name"), "tier")
    joined = counted.join(tiers, F.col("source_name").eqNullSafe(F.col("_name")))
    fate = (F.when(F.col("tier").isin("excluded", "unresolved"), F.col("tier"))
            .when(~F.coalesce(F.col("attribute_description").isin(*attributes), F.lit(False)), "other attribute")
            .when(F.col("no_year"), "no year").when(F.col("blank"), "blank").otherwise("counted"))
    return joined.groupBy("load_batch", "attribute_description", fate.alias("fate")).agg(
        F.sum("n_rows").alias("n_rows"), (F.sum("value") * F.lit(factor)).cast("decimal(38,4)").alias("value_kg"))


def assert_accounted(accounts: DataFrame, fact: DataFrame, attributes=KEPT_ATTRIBUTES) -> None:
    """Raise, naming each measure, when the counted values do not add up to the fact's."""
    rows = accounts.where(F.col("fate") == "counted").groupBy("attribute_description").agg(F.sum("value_kg").alias("kg")).collect()
    source = {r["attribute_description"]: r["kg"] for r in rows}
    totals = fact.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in attributes.values()]).first()
    wrong = [f"{a}: {source.get(a) or 0} kg in the source, {totals[c]} kg in the fact" for a, c in attributes.items() if (source.get(a) or 0) != totals[c]]
    if wrong:
        raise ConstraintError("source rows and fact do not add up: " + "; ".join(wrong))
