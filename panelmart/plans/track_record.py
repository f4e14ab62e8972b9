"""Rankings of every past year at once, each on what was known then, with the growth that followed.

A row of the panel is an entity's latest from its own year until the year before its next row, so every row is
repeated for just those years: the work grows with entities times years, and no year is planned by itself.
Looking back only (the growth over five rows or years, the population of the same year), a row's own
figures are the same in every later year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions.numeric import pct_change
from panelmart.operators.panel import minmax, ranked, top_k_per_group, value_at_offset
from panelmart.plans.marts import GROWTH_ROWS
from panelmart.plans.scoring import DEFAULT, Strategy, composite, scenario_composites
from panelmart.session import stash


def starting_years(panel: DataFrame, horizon: int) -> DataFrame:
    """Market years for which the year ``horizon`` later is one too, as ``as_of``; 65,536 smallints at most."""
    years = panel.select(F.col("market_year").alias("as_of")).distinct()
    later = years.select((F.col("as_of") - F.lit(horizon)).cast("smallint").alias("as_of"))
    return stash(years.join(later, "as_of", "left_semi"), "starting-years")


def latest_by_year(rows: DataFrame, years: DataFrame) -> DataFrame:
    """Each entity's latest row as of every one of ``years`` (column ``as_of``)."""
    last = years.select(F.max("as_of")).scalar()
    following = F.lead("market_year").over(Window.partitionBy("iso3").orderBy("market_year"))
    until = F.least(last, F.coalesce(following - 1, last)).cast("int")
    spans = rows.withColumn("_until", until).where(F.col("market_year") <= F.col("_until"))
    known = spans.withColumn("as_of", F.explode(F.sequence(F.col("market_year").cast("int"), F.col("_until")).cast("array<smallint>")))
    return known.join(F.broadcast(years), "as_of").drop("_until")


def past_candidates(panel: DataFrame, horizon: int) -> DataFrame:
    """Every entity as of every starting year, with its scores then and its growth per head in the ``horizon`` years after."""
    years = starting_years(panel, horizon)
    markets = stash(latest_by_year(panel.select("iso3", "market_year", "domestic_consumption_kg", "population", "kg_per_capita"), years), "past-markets")
    extents = markets.groupBy("as_of").agg(*[
        f(c).alias(f"{name}_{c}") for c in ("domestic_consumption_kg", "population") for name, f in (("lo", F.min), ("hi", F.max))])
    scaled = lambda c: minmax(F.col(c), F.col(f"lo_{c}"), F.col(f"hi_{c}"))

    per_head = panel.where(F.col("kg_per_capita").isNotNull()).select("iso3", "market_year", "kg_per_capita")
    before = value_at_offset(per_head, "iso3", "market_year", "kg_per_capita", GROWTH_ROWS, "_before")
    growth = latest_by_year(before, years).select("as_of", "iso3", pct_change("kg_per_capita", "_before").alias("per_capita_growth_5y"))
    after = value_at_offset(per_head, "iso3", "market_year", "kg_per_capita", -horizon, "_after")
    realized = after.select(F.col("market_year").alias("as_of"), "iso3", pct_change("_after", "kg_per_capita").alias("realized_growth"))
    return (markets.join(F.broadcast(extents), "as_of").join(growth, ["as_of", "iso3"], "left").join(realized, ["as_of", "iso3"], "left")
            .select("as_of", "iso3", "population", "kg_per_capita", scaled("domestic_consumption_kg").alias("size_score"),
                    scaled("population").alias("population_score"), "per_capita_growth_5y", "realized_growth"))


def strategy_track_record(panel: DataFrame, scenarios: DataFrame, horizon: int = 5, k: int = 3) -> DataFrame:
    """Per scenario and starting year: its candidates, the mean growth of its ``k`` best, and that of all of them.

    Means leave out markets without a figure, also among the ``k`` best, where none takes their place.
    """
    ranking = ["scenario_id", "as_of"]
    scored = stash(scenario_composites(past_candidates(panel, horizon), scenarios, per=("as_of",)), "past-composites")
    field = scored.groupBy(*ranking).agg(F.count(F.lit(1)).alias("n_candidates"), F.avg("realized_growth").alias("field_growth"))
    best = top_k_per_group(scored, ranking, ranked(scored, "composite", "iso3"), k)
    top = best.groupBy(*ranking).agg(F.avg("realized_growth").alias("top_growth"))
    return field.join(top, ranking).select(*ranking, "n_candidates", "top_growth", "field_growth")


def walk_forward_weights(panel: DataFrame, horizon: int = 5, k: int = 3, steps: int = 20, default: Strategy = DEFAULT) -> DataFrame:
    """Per starting year: the weights whose earlier picks had grown most by then, and how their next picks grew.

    Weights are all multiples of ``1 / steps`` that add up to 1, those of ``default`` among them; its population
    floor holds for all. Only picks whose ``horizon`` years had passed by a starting year count for its choice.
    """
    one = panel.sparkSession.createDataFrame(
        [(0, default.w_growth, default.w_headroom, default.w_size, default.w_population, default.min_population)],
        "scenario_id int, w_growth double, w_headroom double, w_size double, w_population double, min_population long")
    scores = ["headroom_score", "pcgrowth_score", "size_score", "population_score"]
    field = stash(scenario_composites(past_candidates(panel, horizon), one, per=("as_of",)).select(
        "as_of", "iso3", *scores, "realized_growth"), "past-scores")

    # Every candidate meets every strategy where it lies; a task sends on at most k candidates of each.
    parts = ["growth", "headroom", "size", "population"]
    left, weighed = F.lit(steps), field
    for part in parts[:-1]:
        weighed = weighed.withColumn(part, F.explode(F.sequence(F.lit(0), left)))
        left = left - F.col(part)
    weighed = weighed.withColumn("population", left)
    weighed = weighed.select("as_of", *parts, "iso3", "realized_growth", composite(*[F.col(p) for p in parts]))
    best = top_k_per_group(weighed, ["as_of", *parts], ranked(weighed, "composite", "iso3"), k)
    tops = best.groupBy("as_of", *parts).agg(F.avg("realized_growth").alias("top_growth"))

    known = Window.partitionBy(*parts).orderBy(F.col("as_of").cast("int")).rangeBetween(Window.unboundedPreceding, -horizon)
    judged = tops.withColumn("past_growth", F.avg("top_growth").over(known))
    order = F.when(F.col("past_growth").isNotNull(), F.struct(F.rint(F.col("past_growth") * 1e9), *parts[:-1]))
    usual = F.lit(True)
    for part in parts:
        usual &= F.col(part) == round(getattr(default, f"w_{part}") * steps)
    chosen = judged.groupBy("as_of").agg(
        F.max_by(F.struct(*parts, "past_growth", "top_growth"), order).alias("best"), F.max(F.when(usual, F.col("top_growth"))).alias("default_growth"))
    return chosen.where("best IS NOT NULL").select(
        "as_of", *[(F.col(f"best.{p}") / steps).alias(f"w_{p}") for p in parts],
        "best.past_growth", F.col("best.top_growth").alias("next_growth"), "default_growth")
