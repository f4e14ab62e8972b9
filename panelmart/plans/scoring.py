"""Weighted market ranking over the scorecard: candidates, scores, composite, leaderboards.

A strategy is four weights and a population floor. Single-strategy queries take
them as arguments; the scenario queries rank under every row of a scenario table
at once, scaling each scenario's scores over its own candidates with a grouped
aggregate and ranking with a per-scenario top-k that Spark limits before the
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.functions.numeric import format_percent, format_score, round_places
from panelmart.operators.panel import extents, global_rank, minmax, rank_within_groups, ranked, top_k, top_k_per_group
from panelmart.session import stash


@dataclass(frozen=True)
class Strategy:
    """Weights of per-capita growth, headroom, size and population, and the population floor."""

    w_growth: float = 0.40
    w_headroom: float = 0.30
    w_size: float = 0.15
    w_population: float = 0.15
    min_population: int = 20_000_000

    @classmethod
    def from_row(cls, row) -> "Strategy":
        return cls(row["w_growth"], row["w_headroom"], row["w_size"], row["w_population"], row["min_population"])


DEFAULT = Strategy()

CANDIDATE_COLUMNS = (
    "iso3", "country_name", "continent", "population", "market_size_kg", "kg_per_capita",
    "size_score", "growth_score", "population_score", "per_capita_growth_5y",
)


def with_growth(scorecard: DataFrame, pc_growth: DataFrame) -> DataFrame:
    """The scorecard with per-capita growth attached (NULL when the entity has none)."""
    g = pc_growth.select("iso3", "per_capita_growth_5y")
    return scorecard.join(g, "iso3", "left").select(*CANDIDATE_COLUMNS)


def ranking_candidates(scorecard: DataFrame, pc_growth: DataFrame, min_population: int = DEFAULT.min_population) -> DataFrame:
    """Entities eligible for ranking: population at least the floor (a NULL population fails)."""
    return with_growth(scorecard, pc_growth).where(F.col("population") >= F.lit(min_population))


def _headroom_growth_inputs(df: DataFrame) -> DataFrame:
    return df.withColumn("_p", F.coalesce(F.col("kg_per_capita"), F.lit(0.0))).withColumn(
        "_g", F.coalesce(F.col("per_capita_growth_5y"), F.lit(0.0))
    )


def _scores(p_lo, p_hi, g_lo, g_hi):
    """Headroom (equal values give 1) and per-capita growth (equal values give 0) scores."""
    p, g = F.col("_p"), F.col("_g")
    d = F.when(p_hi - p_lo == 0, F.lit(1.0)).otherwise(p_hi - p_lo)
    e = F.when(g_hi - g_lo == 0, F.lit(1.0)).otherwise(g_hi - g_lo)
    return (F.lit(1.0) - (p - p_lo) / d).alias("headroom_score"), ((g - g_lo) / e).alias("pcgrowth_score")


def candidate_scores(candidates: DataFrame) -> DataFrame:
    """Candidates with headroom and per-capita growth scores scaled over the candidates."""
    c = _headroom_growth_inputs(candidates)
    p_lo, p_hi = extents(c, "_p")
    g_lo, g_hi = extents(c, "_g")
    headroom, pcgrowth = _scores(p_lo, p_hi, g_lo, g_hi)
    return c.select(*candidates.columns, headroom, pcgrowth)


def composite(w_growth, w_headroom, w_size, w_population):
    """Weighted mean of the four scores; NULL size or population scores count as 0, all-zero weights give 0."""
    wg, wh, ws, wp = (x if hasattr(x, "cast") else F.lit(float(x)) for x in (w_growth, w_headroom, w_size, w_population))
    total = wg + wh + ws + wp
    denom = F.when(total == 0, F.lit(1.0)).otherwise(total)
    num = (
        wg * F.col("pcgrowth_score")
        + wh * F.col("headroom_score")
        + ws * F.coalesce(F.col("size_score"), F.lit(0.0))
        + wp * F.coalesce(F.col("population_score"), F.lit(0.0))
    )
    return (num / denom).alias("composite")


def composite_scores(scored: DataFrame, strategy: Strategy = DEFAULT) -> DataFrame:
    """The composite per candidate; the compound-growth score is deliberately not used."""
    return scored.select(
        *scored.columns,
        composite(strategy.w_growth, strategy.w_headroom, strategy.w_size, strategy.w_population),
    )


def score_candidates(scorecard: DataFrame, pc_growth: DataFrame, strategy: Strategy = DEFAULT) -> DataFrame:
    """Candidates under a strategy's floor, scored and combined."""
    return composite_scores(candidate_scores(ranking_candidates(scorecard, pc_growth, strategy.min_population)), strategy)


def leaderboard(composites: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` best composites with display rounding.

    Composites equal to nine decimals are ordered by code. Growth is shown in
    percent to one place, per-head consumption to two places, the composite to three.
    """
    top = top_k(composites, ranked(composites, "composite", "iso3"), k)
    return top.select(
        "rank", "iso3", "country_name",
        round_places("composite", 3).alias("composite"),
        round_places(F.col("per_capita_growth_5y") * 100.0, 1).alias("per_capita_growth_pct"),
        round_places("kg_per_capita", 2).alias("kg_per_capita"),
        "market_size_kg", "population",
    )


def rank_all(composites: DataFrame) -> DataFrame:
    """Every candidate with its position under the leaderboard's order, no limit."""
    return global_rank(composites, ranked(composites, "composite", "iso3"))


def market_landscape(scorecard: DataFrame, pc_growth: DataFrame, min_population: int = 5_000_000) -> DataFrame:
    """Penetration against per-capita growth for markets above the floor (strictly) with a growth figure."""
    joined = scorecard.join(pc_growth.select("iso3", "per_capita_growth_5y"), "iso3", "inner")
    kept = joined.where((F.col("population") > F.lit(min_population)) & F.col("per_capita_growth_5y").isNotNull())
    return kept.select(
        "iso3", "country_name", "continent", "kg_per_capita", "population",
        round_places(F.col("per_capita_growth_5y") * 100.0, 1).alias("growth_pct"),
    )


def trend_series(trend: DataFrame, since: int = 1990) -> DataFrame:
    """World consumption from ``since`` on, in million tonnes to two places, by year."""
    return trend.where(F.col("year") >= since).select(
        "year", round_places(F.col("world_consumption_kg").cast("double") / 1e9, 2).alias("million_tonnes")
    ).orderBy("year")


# -- scenario tables ----------------------------------------------------------

def _with_scenarios(candidates: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Each candidate once for every scenario whose population floor it meets; columns that both have must be equal.

    Candidates are dealt over slices and every slice meets all scenarios, so the pairs are
    spread over as many tasks as a shuffle has, however many there are of either.
    """
    slices = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = candidates.withColumn("_slice", F.pmod(F.xxhash64("iso3"), F.lit(slices)).cast("int"))
    repeated = scenarios.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    shared = ["_slice", *[c for c in scenarios.columns if c in candidates.columns]]
    return dealt.join(repeated, shared).where(F.col("population") >= F.col("min_population")).drop("_slice")


def scenario_composites(base: DataFrame, scenarios: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Every candidate under every scenario whose floor it meets, with per-scenario scores.

    ``per`` names columns of ``base`` whose values are ranked apart. The extents, one row per ranking, join the scenario table and reach the candidates with
    it, so candidates are never gathered by scenario.
    """
    s = scenarios.select("scenario_id", "w_growth", "w_headroom", "w_size", "w_population", "min_population")
    cands = _headroom_growth_inputs(base)
    ext = stash(_with_scenarios(cands, s).groupBy("scenario_id", *per).agg(
        F.min("_p").alias("p_lo"), F.max("_p").alias("p_hi"), F.min("_g").alias("g_lo"), F.max("_g").alias("g_hi")
    ), "scenario_extents")
    scored = _with_scenarios(cands, s.join(ext, "scenario_id"))
    headroom, pcgrowth = _scores(F.col("p_lo"), F.col("p_hi"), F.col("g_lo"), F.col("g_hi"))
    scored = scored.select("*", headroom, pcgrowth)
    return scored.select(
        "scenario_id", *base.columns, "headroom_score", "pcgrowth_score",
        composite(F.col("w_growth"), F.col("w_headroom"), F.col("w_size"), F.col("w_population")),
    )


def scenario_leaderboards(base: DataFrame, scenarios: DataFrame, k: int = 12) -> DataFrame:
    """The top ``k`` of every scenario: scenario, rank, code and unrounded composite."""
    comp = scenario_composites(base, scenarios)
    top = top_k_per_group(comp, "scenario_id", ranked(comp, "composite", "iso3"), k)
    return top.select("scenario_id", "rank", "iso3", "composite")


def weight_sensitivity(base: DataFrame, scenarios: DataFrame, k: int = 3) -> DataFrame:
    """Entities in the top ``k`` of at least one scenario, how often, best rank, and whether in all."""
    tops = stash(scenario_leaderboards(base, scenarios, k), "scenario_tops")
    n_with_candidates = tops.select(F.count_distinct("scenario_id")).scalar()
    return tops.groupBy("iso3").agg(
        F.count(F.lit(1)).alias("n_top"), F.min("rank").cast("int").alias("best_rank")
    ).withColumn("in_all", F.col("n_top") == n_with_candidates)


def scenario_ranks(base: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every candidate's position under every scenario, in the leaderboard's order, no limit."""
    comp = scenario_composites(base, scenarios)
    ranks = rank_within_groups(comp, "scenario_id", ranked(comp, "composite", "iso3"))
    return ranks.select("scenario_id", "iso3", "rank", "composite")


def rank_changes(base: DataFrame, scenarios: DataFrame, baseline_id: int = 1) -> DataFrame:
    """Each other scenario's candidates with their position there and under the baseline scenario.

    ``rank_change`` is the baseline position minus the scenario's, so a positive
    value is a move up. A candidate that misses the baseline's population floor
    has no baseline position; one that misses the scenario's floor is not listed.
    """
    ranks = stash(scenario_ranks(base, scenarios), "scenario_ranks")
    baseline = ranks.where(F.col("scenario_id") == F.lit(baseline_id)).select("iso3", F.col("rank").alias("baseline_rank"))
    others = ranks.where(F.col("scenario_id") != F.lit(baseline_id))
    return others.join(baseline, "iso3", "left").select(
        "scenario_id", "iso3", "rank", "baseline_rank", (F.col("baseline_rank") - F.col("rank")).alias("rank_change"),
    )


def backtest_ranking(ranked_as_of: DataFrame, per_capita: DataFrame, as_of: int, horizon: int) -> DataFrame:
    """Each candidate ranked on data up to ``as_of`` with its realised per-head growth ``horizon`` years later."""
    pc = per_capita.select("iso3", "year", "kg_per_capita")
    base = pc.where(F.col("year") == as_of).select("iso3", F.col("kg_per_capita").alias("_base"))
    later = pc.where(F.col("year") == as_of + horizon).select("iso3", F.col("kg_per_capita").alias("_later"))
    out = ranked_as_of.join(base, "iso3", "left").join(later, "iso3", "left")
    realized = F.when(F.col("_base") > 0, F.col("_later") / F.col("_base") - F.lit(1.0))
    return out.select(
        "iso3", F.col("rank").alias("rank_as_of"), F.col("composite").alias("composite_as_of"),
        realized.alias("realized_growth"),
    )


def labelled_board(composites: DataFrame, k: int = 12, headlines: int = 3) -> DataFrame:
    """The leaderboard's rows with their display labels; the first ``headlines`` are headlines.

    Labels come from unrounded values. Missing growth leaves both growth labels NULL.
    """
    top = top_k(composites, ranked(composites, "composite", "iso3"), k)
    growth = F.col("per_capita_growth_5y")
    return top.select(
        "rank", "iso3", "country_name", (F.col("rank") <= headlines).alias("headline"),
        format_score("composite").alias("score_label"),
        F.concat(format_percent(growth, 0), F.lit(" per-capita growth")).alias("growth_headline"),
        format_percent(growth, 1).alias("growth_label"),
    )
