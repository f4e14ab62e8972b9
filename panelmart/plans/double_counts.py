"""What repeated source rows, which add up in the published tables, do to the market ranking."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.operators.profile import distinct_observations
from panelmart.plans import marts, scoring
from panelmart.plans.star import build_star
from panelmart.session import stash
from panelmart.sources.tables import Sources


def _positions(src: Sources, resolution: DataFrame, side: str) -> DataFrame:
    """Every candidate's position, composite and market size in a ranking of its own, named after ``side``."""
    panel = stash(marts.panel(build_star(src, resolution, gate=False)), f"panel-{side}")
    card = stash(marts.market_scorecard(panel), f"scorecard-{side}")
    ranked = scoring.rank_all(stash(scoring.score_candidates(card, marts.per_capita_growth(panel)), f"composites-{side}"))
    return ranked.select("iso3", F.col("rank").alias(f"rank_{side}"), F.col("composite").alias(f"composite_{side}"),
                         F.col("market_size_kg").alias(f"market_size_{side}_kg"))


def double_count_impact(src: Sources, resolution: DataFrame) -> DataFrame:
    """Every candidate as published and as it would rank had each observation been loaded once.

    Leaving out copies loses no entity and no year, so both rankings hold the same candidates.
    """
    once = replace(src, observations=distinct_observations(src.observations))
    both = _positions(src, resolution, "published").join(_positions(once, resolution, "corrected"), "iso3")
    return both.select("iso3", *[c.format(side) for c in ("rank_{}", "composite_{}", "market_size_{}_kg") for side in ("published", "corrected")])
