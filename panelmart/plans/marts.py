"""The analytical marts over the star.

Most marts are projections of one per-entity-per-year *panel*: the measure fact
with its dimension attributes, the population of the same year, consumption per
head, and the consumption five rows earlier. Jobs that use the panel several
times store it first; a rebuild reads it from the first two marts it published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions.numeric import cagr, pct_change, safe_ratio
from panelmart.operators.panel import extents, lag_rows, latest_per_entity, minmax, top_k_per_group, value_at_offset
from panelmart.plans.star import Star
from panelmart.session import stash

GROWTH_ROWS = 5
TOTAL_TYPE = "decimal(38,4)"


def panel(star: Star, growth_rows: int = GROWTH_ROWS) -> DataFrame:
    """Fact rows with dimension attributes, population, per-head consumption and row-lagged consumption."""
    fact = star.fact_coffee
    dim = star.dim_country.select("iso3", "country_name", "continent")
    pop = star.fact_population.select("iso3", F.col("year").alias("market_year"), "population")
    joined = fact.join(dim, "iso3", "left").join(pop, ["iso3", "market_year"], "left")
    with_ratio = joined.withColumn("kg_per_capita", safe_ratio("domestic_consumption_kg", "population"))
    return with_row_growth(with_ratio, growth_rows)


def star_rows(star: Star) -> DataFrame:
    """Every fact row with all its dimension attributes and the population of its year."""
    dim = star.dim_country.select("iso3", "country_name", "iso2", "continent", "region")
    pop = star.fact_population.select("iso3", F.col("year").alias("market_year"), "population")
    measures = [c for c in star.fact_coffee.columns if c not in ("iso3", "market_year")]
    joined = star.fact_coffee.join(dim, "iso3", "left").join(pop, ["iso3", "market_year"], "left")
    return joined.select("iso3", "market_year", *dim.columns[1:], *measures, "population")


def with_row_growth(fact: DataFrame, growth_rows: int = GROWTH_ROWS) -> DataFrame:
    """Fact rows with the consumption ``growth_rows`` rows earlier and the growth since."""
    lagged = lag_rows(fact, "iso3", "market_year", "domestic_consumption_kg", growth_rows, "consumption_5y_ago")
    return lagged.withColumn("cagr_5y", cagr("domestic_consumption_kg", "consumption_5y_ago", growth_rows))


def panel_from_marts(per_capita: DataFrame, growth: DataFrame) -> DataFrame:
    """The panel's columns that later marts need, from the stored consumption per head and market growth."""
    joined = per_capita.join(growth.select("iso3", "year", "consumption_5y_ago", "cagr_5y"), ["iso3", "year"], "left")
    return joined.withColumnRenamed("year", "market_year")


def consumption_per_capita(p: DataFrame) -> DataFrame:
    """Consumption per head for every fact row; rows without population are kept."""
    return p.select(
        "iso3", "country_name", "continent", F.col("market_year").alias("year"),
        "domestic_consumption_kg", "population", "kg_per_capita",
    )


def market_growth(p: DataFrame) -> DataFrame:
    """Compound annual growth against the row five rows earlier (exponent always 1/5)."""
    return p.select(
        "iso3", F.col("market_year").alias("year"),
        F.col("domestic_consumption_kg").alias("consumption"), "consumption_5y_ago", "cagr_5y",
    )


def market_growth_by_period(fact: DataFrame, years: int = GROWTH_ROWS) -> DataFrame:
    """Compound annual growth against exactly ``years`` calendar years earlier."""
    shifted = value_at_offset(fact, "iso3", "market_year", "domestic_consumption_kg", years, "consumption_5y_ago")
    return shifted.select(
        "iso3", F.col("market_year").alias("year"),
        F.col("domestic_consumption_kg").alias("consumption"), "consumption_5y_ago",
        cagr("domestic_consumption_kg", "consumption_5y_ago", years).alias("cagr_5y"),
    )


def market_scorecard(p: DataFrame) -> DataFrame:
    """Each entity at its latest market year, with size, growth and population scaled 0-1 over all entities.

    The latest year is the greatest fact year even when its values are NULL.
    Size and population scores are NULL for a NULL input; missing growth scores
    as 0 growth. Any score is NULL when all entities share one value.
    """
    return scaled_scorecard(latest_markets(p))


def latest_markets(p: DataFrame) -> DataFrame:
    """Each entity's row of the latest market year, before any scaling."""
    latest = latest_per_entity(
        p.select("iso3", "market_year", "country_name", "continent", "domestic_consumption_kg",
                 "kg_per_capita", "population", "cagr_5y"),
        "iso3", "market_year",
    )
    return latest.select(
        "iso3", "country_name", "continent", F.col("market_year").alias("latest_year"),
        F.col("domestic_consumption_kg").alias("market_size_kg"), "kg_per_capita", "population", "cagr_5y",
    )


def scaled_scorecard(latest: DataFrame) -> DataFrame:
    """The latest rows with their scores."""
    # Stored once: the extents below are scalar subqueries over these rows, and
    # without the stored copy each would re-run the panel's window over the fact.
    card = stash(latest, "scorecard_rows")
    growth = F.coalesce(F.col("cagr_5y"), F.lit(0.0))
    size_lo, size_hi = extents(card, "market_size_kg")
    g_lo, g_hi = extents(card, growth)
    pop_lo, pop_hi = extents(card, "population")
    return card.select(
        "*",
        minmax(F.col("market_size_kg"), size_lo, size_hi).alias("size_score"),
        minmax(growth, g_lo, g_hi).alias("growth_score"),
        minmax(F.col("population"), pop_lo, pop_hi).alias("population_score"),
    )


def per_capita_growth(p: DataFrame, years: int = GROWTH_ROWS) -> DataFrame:
    """Cumulative change in consumption per head from exactly ``years`` before each entity's latest per-head year."""
    have = p.where(F.col("kg_per_capita").isNotNull()).select(
        "iso3", "market_year", "country_name", "continent", "population", "kg_per_capita"
    )
    shifted = value_at_offset(have, "iso3", "market_year", "kg_per_capita", years, "per_capita_5y_ago")
    latest = latest_per_entity(shifted, "iso3", "market_year")
    return latest.select(
        "iso3", "country_name", "continent", "population", "per_capita_5y_ago",
        F.col("kg_per_capita").alias("per_capita_now"),
        pct_change("kg_per_capita", "per_capita_5y_ago").alias("per_capita_growth_5y"),
    )


def global_trend(fact: DataFrame) -> DataFrame:
    """World consumption and production per market year; NULL summands skipped."""
    return fact.groupBy("market_year").agg(
        F.sum("domestic_consumption_kg").cast(TOTAL_TYPE).alias("world_consumption_kg"),
        F.sum("production_kg").cast(TOTAL_TYPE).alias("world_production_kg"),
    ).select(F.col("market_year").alias("year"), "world_consumption_kg", "world_production_kg")


def regional_rollup(star: Star) -> DataFrame:
    """Consumption and consumption per head by region, by continent and for the world, per market year.

    Per head, only rows that have a figure count on either side. A missing continent or region is a group of its own:
    the grouping id, not a NULL, tells a total from it. All levels come from one aggregation, combined before its shuffle.
    """
    places = star.dim_country.select("iso3", "continent", "region")
    people = star.fact_population.select("iso3", F.col("year").alias("market_year"), "population")
    rows = star.fact_coffee.join(places, "iso3", "left").join(people, ["iso3", "market_year"], "left").select(
        "continent", "region", F.col("market_year").alias("year"), "domestic_consumption_kg",
        F.when(safe_ratio("domestic_consumption_kg", "population").isNotNull(), F.struct("domestic_consumption_kg", "population")).alias("both"))
    levels = {"region": ["continent", "region", "year"], "continent": ["continent", "year"], "world": ["year"]}
    summed = rows.groupingSets([[F.col(c) for c in keys] for keys in levels.values()], "continent", "region", "year").agg(
        F.grouping_id().alias("totals"), F.count(F.lit(1)).alias("n_codes"),
        F.sum("domestic_consumption_kg").cast(TOTAL_TYPE).alias("consumption_kg"),
        F.sum("both.domestic_consumption_kg").alias("eaten"), F.sum("both.population").alias("population"))
    # One bit per column left out: none, region, then continent and region.
    level = F.when(F.col("totals") == 0, "region").when(F.col("totals") == 2, "continent").otherwise("world")
    return summed.select(level.alias("level"), "continent", "region", "year", "n_codes", "consumption_kg", "population",
                         safe_ratio("eaten", "population").alias("kg_per_capita"))


def growth_drivers(p: DataFrame, years: int = GROWTH_ROWS) -> DataFrame:
    """Each market's change in consumption over exactly ``years`` years, split into more people and more per head.

    Each effect takes the mean of the other factor at both ends, so the two add up to the change. Its share is of all
    changes of the year, whose sums are at most one row for each of 65,536 smallints and reach every task.
    """
    then = F.first(F.struct("domestic_consumption_kg", "population", "kg_per_capita")).over(
        Window.partitionBy("iso3").orderBy(F.col("market_year").cast("int")).rangeBetween(-years, -years))
    rows = p.where(F.col("kg_per_capita").isNotNull()).withColumn("_then", then).where(F.col("_then").isNotNull())
    people, head = F.col("population").cast("double"), F.col("kg_per_capita")
    people_then, head_then = F.col("_then.population").cast("double"), F.col("_then.kg_per_capita")
    split = rows.select(
        "iso3", F.col("market_year").alias("year"),
        (F.col("domestic_consumption_kg") - F.col("_then.domestic_consumption_kg")).cast("decimal(24,4)").alias("change_kg"),
        ((people - people_then) * (head + head_then) / 2).alias("population_effect_kg"),
        ((head - head_then) * (people + people_then) / 2).alias("per_head_effect_kg"))
    world = split.groupBy("year").agg(F.sum("change_kg").alias("_world"))
    share = F.when(F.col("_world") != 0, F.col("change_kg").cast("double") / F.col("_world").cast("double"))
    return split.join(F.broadcast(world), "year").select(
        "iso3", "year", "change_kg", "population_effect_kg", "per_head_effect_kg", share.alias("share_of_change"))


def import_dependence(fact: DataFrame) -> DataFrame:
    """Imports as a share of domestic consumption per fact row."""
    ratio = F.when(F.col("imports_kg").isNotNull(), safe_ratio("imports_kg", "domestic_consumption_kg"))
    return fact.select(
        "iso3", F.col("market_year").alias("year"), "imports_kg", "domestic_consumption_kg",
        ratio.alias("import_dependence"),
    )


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def apparent_consumption(fact: DataFrame) -> DataFrame:
    """Reported consumption against supply less exports and ending stocks (NULL terms as 0)."""
    apparent = (
        _zero("beginning_stocks_kg") + _zero("production_kg") + _zero("imports_kg")
        - _zero("exports_kg") - _zero("ending_stocks_kg")
    )
    apparent = apparent.cast(TOTAL_TYPE)
    return fact.select(
        "iso3", F.col("market_year").alias("year"), "domestic_consumption_kg",
        apparent.alias("apparent_consumption_kg"),
        F.when(F.col("domestic_consumption_kg").isNotNull(),
               (F.col("domestic_consumption_kg") - apparent).cast(TOTAL_TYPE)).alias("gap_kg"),
    )


def supply_concentration(fact: DataFrame, k: int = 2) -> DataFrame:
    """Per year: total production, the ``k`` largest producers and their share of the total."""
    producing = fact.where(F.col("production_kg").isNotNull()).select("iso3", "market_year", "production_kg")
    totals = producing.groupBy("market_year").agg(F.sum("production_kg").alias("total"))
    top = top_k_per_group(producing, "market_year", [F.col("production_kg").desc(), F.col("iso3").asc()], k)
    tops = top.groupBy("market_year").agg(
        F.sort_array(F.collect_list(F.struct("rank", "iso3"))).alias("_ranked"),
        F.sum("production_kg").alias("top_sum"),
    )
    joined = totals.join(tops, "market_year")
    return joined.select(
        F.col("market_year").alias("year"),
        F.col("total").cast(TOTAL_TYPE).alias("total_production_kg"),
        F.transform("_ranked", lambda s: s.getField("iso3")).alias("top_codes"),
        F.col("top_sum").cast(TOTAL_TYPE).alias("top_production_kg"),
        safe_ratio("top_sum", "total").alias("top_share"),
    )


def consumption_share(fact: DataFrame) -> DataFrame:
    """Each code's share of world domestic consumption per market year.

    Yearly totals are a grouped aggregate joined back on the year. A year is a
    smallint, so they are 65,536 rows at most and are broadcast; no task ever holds all codes of a year.
    """
    totals = fact.groupBy("market_year").agg(F.sum("domestic_consumption_kg").alias("_world"))
    joined = fact.select("iso3", "market_year", "domestic_consumption_kg").join(F.broadcast(totals), "market_year")
    return joined.select(
        "iso3", F.col("market_year").alias("year"), "domestic_consumption_kg",
        F.col("_world").cast(TOTAL_TYPE).alias("world_consumption_kg"),
        F.when(F.col("domestic_consumption_kg").isNotNull(), safe_ratio("domestic_consumption_kg", "_world")).alias("share"),
    )


def ranking_dropouts(scorecard: DataFrame, fact_population: DataFrame) -> DataFrame:
    """Scorecard entities whose latest-year population is missing, with their last population year."""
    last = fact_population.groupBy("iso3").agg(F.max("year").alias("last_population_year"))
    missing = scorecard.where(F.col("population").isNull()).select("iso3", "country_name", "latest_year")
    return missing.join(last, "iso3", "left").select(
        "iso3", "country_name", "latest_year", F.col("last_population_year").cast("smallint")
    )
