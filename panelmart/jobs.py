"""Jobs: one function per query, each taking ``(spark, source_dir)`` and returning a DataFrame.

``source_dir`` holds the raw tables as Parquet (``supply_obs``, ``area_codes``,
``population_wide``, ``name_overrides`` and ``weight_scenarios``). Jobs that
publish tables write them to an atomic table store (:class:`Warehouse`) whose
root defaults to a folder under the session's ``spark.checkpoint.dir``, the
cluster's shared scratch space; pass ``warehouse`` to choose another.

Analytical jobs build the star in the same run. Its tables are stored once
so a mart that reads the fact several times (joins, scalar subqueries for the
scaling extents) never repeats the aggregation of the long source.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.operators import profile, resolve as rs
from panelmart.operators import quality as q
from panelmart.operators import reshape
from panelmart.plans import double_counts, incremental, marts, outlook, rebuild, refresh, scoring, track_record
from panelmart.plans.star import DIMENSION, MEASURE_FACT, PERIOD_FACT, Star, build_star, resolve
from panelmart.schemas import define_layers, describe_layers
from panelmart.session import checkpoint_dir, stash
from panelmart.sources.tables import LONG_SOURCE, NAME_RULES, POPULATION, SPINE, Sources, load_csv_sources, load_sources, read_raw
from panelmart.sources.warehouse import Warehouse, default_root, replace_table as _replace

# -- shared building blocks ------------------------------------------------------


def warehouse_for(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> Warehouse:
    """The table store of a source folder: ``warehouse`` or one folder per source under the checkpoint dir."""
    if warehouse is None:
        digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
        checkpoint_dir(spark)
        warehouse = default_root(spark, "panelmart-warehouse", digest)
    return Warehouse(spark, warehouse)


def _sources(spark, source_dir, with_scenarios=False) -> Sources:
    checkpoint_dir(spark)
    return load_sources(spark, source_dir, with_scenarios)


def _resolved(spark, source_dir, with_scenarios=False):
    src = _sources(spark, source_dir, with_scenarios)
    return src, resolve(src)


def _star(spark, source_dir, gate=False, checked=False, with_scenarios=False):
    """Sources, resolution and the star, its tables stored once for the job's reuse."""
    src, res = _resolved(spark, source_dir, with_scenarios)
    built = build_star(src, res, gate=gate)
    # Only the measure fact aggregates the large source; the dimension and the
    # population fact derive from small inputs and the stored resolution.
    star = Star(built.dim_country, stash(built.fact_coffee, "fact_coffee"), built.fact_population)
    if checked:
        # The checks read these several times, and the panel once more.
        star = Star(stash(star.dim_country, "dim_country"), star.fact_coffee, stash(star.fact_population, "fact_population"))
        q.assert_no_violations(rebuild.star_checks(star))
    return src, res, star


def _panel(spark, source_dir, **kw):
    src, res, star = _star(spark, source_dir, **kw)
    return src, res, star, marts.panel(star)


def _scorecard_and_growth(spark, source_dir, **kw):
    src, res, star, p = _panel(spark, source_dir, **kw)
    p = stash(p, "panel")
    card = stash(marts.market_scorecard(p), "market_scorecard")
    pcg = stash(marts.per_capita_growth(p), "per_capita_growth")
    return src, star, card, pcg


def _mapping(spark, source_dir):
    src, res = _resolved(spark, source_dir)
    return src, rs.resolved_mapping(res)


# -- ingestion -------------------------------------------------------------------


def ingest_long_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw observations bound by name and cast to their declared types, every row kept."""
    return _sources(spark, source_dir).observations


def ingest_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The spine under canonical column names, geometry left out."""
    return _sources(spark, source_dir).spine


def unpivot_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population per code and year, aggregates included."""
    return reshape.unpivot_periods(read_raw(spark, source_dir, POPULATION))


# -- resolution --------------------------------------------------------------------


def normalize_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return rs.normalize_names(_sources(spark, source_dir).observations)


def spine_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rs.spine_lookup(_sources(spark, source_dir).spine)


def compile_overrides(spark: SparkSession, source_dir: str) -> DataFrame:
    return rs.compile_overrides(_sources(spark, source_dir).name_rules)


def resolve_names(spark: SparkSession, source_dir: str) -> DataFrame:
    _, res = _resolved(spark, source_dir)
    return res.select("source_name", "match_key", "tier", "iso3")


def invalid_overrides(spark: SparkSession, source_dir: str) -> DataFrame:
    _, res = _resolved(spark, source_dir)
    return rs.invalid_overrides(res)


def reconciliation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    _, res = _resolved(spark, source_dir)
    return rs.reconciliation_report(res)


def unresolved_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unresolved names; raises (after storing them) when there is any."""
    _, res = _resolved(spark, source_dir)
    rs.assert_resolved(res)
    return rs.unresolved_names(res).select("source_name", "reason")


def resolve_source_names(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The name-to-code mapping behind the gate; the report is published as table ``resolution_report``."""
    _, res = _resolved(spark, source_dir)
    _replace(warehouse_for(spark, source_dir, warehouse), "resolution_report", rs.reconciliation_report(res))
    rs.assert_resolved(res)
    return rs.resolved_mapping(res)


def override_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    src, res = _resolved(spark, source_dir)
    return rs.override_audit(src.name_rules, src.observations, res, src.spine)


def match_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return rs.match_coverage(src.observations, src.spine)


def spine_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return rs.spine_collisions(_sources(spark, source_dir).spine)


def suggest_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    src, res = _resolved(spark, source_dir)
    return rs.suggest_matches(res, src.spine)


# -- star builders ------------------------------------------------------------------


def build_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    src, res = _resolved(spark, source_dir)
    return reshape.build_dimension(src.spine, rs.resolved_codes(res))


def build_measure_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    src, mapping = _mapping(spark, source_dir)
    return reshape.build_measure_fact(src.observations, mapping)


def unit_aware_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The measure fact converting each observation by its own unit of measure."""
    src, mapping = _mapping(spark, source_dir)
    return reshape.build_unit_aware_fact(src.observations, mapping)


def build_period_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    src, res = _resolved(spark, source_dir)
    return reshape.build_period_fact(src.population, rs.resolved_codes(res))


def _checks(spark, source_dir) -> dict[str, DataFrame]:
    _, _, star = _star(spark, source_dir)
    return rebuild.star_checks(star)


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return _checks(spark, source_dir)["check_primary_key"]


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return _checks(spark, source_dir)["check_foreign_key"]


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return _checks(spark, source_dir)["check_not_null"]


def check_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return _checks(spark, source_dir)["check_rules"]


def check_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return _checks(spark, source_dir)["check_types"]


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, star, p = _panel(spark, source_dir)
    card = marts.market_scorecard(p)
    return q.table_counts({**star.tables(), "market_scorecard": card})


# -- publishing ---------------------------------------------------------------------


def build_star_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Resolve, build, validate and publish the core tables; their published row counts."""
    return rebuild.publish_star(warehouse_for(spark, source_dir, warehouse), _sources(spark, source_dir))


def build_star_from_csv(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """The same from a folder of CSV exports; every published fact row with its dimension columns and population."""
    checkpoint_dir(spark)
    wh = warehouse_for(spark, folder, warehouse)
    rebuild.publish_star(wh, load_csv_sources(spark, folder))
    return marts.star_rows(Star(wh.read(DIMENSION), wh.read(MEASURE_FACT), wh.read(PERIOD_FACT)))


def materialize_marts(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish the star from the raw tables, then replace the five marts from it."""
    wh = warehouse_for(spark, source_dir, warehouse)
    rebuild.publish_star(wh, _sources(spark, source_dir))
    return rebuild.publish_marts(wh)


def full_rebuild(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Everything from the raw tables, published at once; row counts of the eight tables."""
    return rebuild.full_rebuild(warehouse_for(spark, source_dir, warehouse), _sources(spark, source_dir))


def publish_layers(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild everything, show the tables as the layers ``core`` and ``marts``, and describe every column as readers find it."""
    wh = warehouse_for(spark, source_dir, warehouse)
    rebuild.full_rebuild(wh, _sources(spark, source_dir))
    define_layers(spark, wh)
    return describe_layers(spark)


def replace_table(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the stored measure fact with a fresh build; the rows read back."""
    src, mapping = _mapping(spark, source_dir)
    fact = reshape.build_measure_fact(src.observations, mapping)
    return _replace(warehouse_for(spark, source_dir, warehouse), MEASURE_FACT, fact)


def stage_long(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the resolved long form in kilograms and return it read back."""
    src, mapping = _mapping(spark, source_dir)
    staged = reshape.stage_long(src.observations, mapping)
    return _replace(warehouse_for(spark, source_dir, warehouse), "stage_long", staged)


# -- marts --------------------------------------------------------------------------


def consumption_per_capita(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.consumption_per_capita(_panel(spark, source_dir)[3])


def market_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.market_growth(_panel(spark, source_dir)[3])


def market_growth_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.market_growth_by_period(_star(spark, source_dir)[2].fact_coffee)


def market_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.market_scorecard(_panel(spark, source_dir)[3])


def global_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.global_trend(_star(spark, source_dir)[2].fact_coffee)


def per_capita_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.per_capita_growth(_panel(spark, source_dir)[3])


def import_dependence(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.import_dependence(_star(spark, source_dir)[2].fact_coffee)


def supply_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.supply_concentration(_star(spark, source_dir)[2].fact_coffee)


def apparent_consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.apparent_consumption(_star(spark, source_dir)[2].fact_coffee)


def consumption_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.consumption_share(_star(spark, source_dir)[2].fact_coffee)


def regional_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consumption by region, continent and world."""
    return marts.regional_rollup(_star(spark, source_dir)[2])


def growth_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.growth_drivers(_panel(spark, source_dir)[3])


def consumption_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every market's consumption in the next five years if its trend goes on, and how well that held before."""
    src, mapping = _mapping(spark, source_dir)
    return outlook.consumption_outlook(reshape.build_measure_fact(src.observations, mapping))


def ranking_dropouts(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, star, p = _panel(spark, source_dir)
    card = marts.market_scorecard(p)
    return marts.ranking_dropouts(card, star.fact_population)


def check_magnitude(spark: SparkSession, source_dir: str, year: int = 2020,
                    lo: float | None = None, hi: float | None = None,
                    min_kg_per_head: float = 0.5, max_kg_per_head: float = 20.0) -> DataFrame:
    """World consumption of ``year`` against bounds; raises when it lies outside.

    Without explicit bounds they follow from the population of the resolved
    codes that year: between ``min_kg_per_head`` and ``max_kg_per_head`` per
    person, a band of a factor of 40, which an error of a factor of 60 falls out of.
    """
    _, _, star = _star(spark, source_dir)
    if lo is None or hi is None:
        people = star.fact_population.where(F.col("year") == year).agg(F.sum("population")).first()[0] or 0
        lo = float(people) * min_kg_per_head if lo is None else lo
        hi = float(people) * max_kg_per_head if hi is None else hi
    result = stash(q.check_magnitude(marts.global_trend(star.fact_coffee), year, lo, hi), "check_magnitude")
    row = result.first()
    if not row["passed"]:
        raise q.ConstraintError(
            f"world consumption {row['world_consumption_kg']} kg in {year} is outside [{lo}, {hi}]; check the unit factor"
        )
    return result


# -- scoring ------------------------------------------------------------------------


def ranking_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, card, pcg = _scorecard_and_growth(spark, source_dir)
    return scoring.ranking_candidates(card, pcg)


def candidate_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, card, pcg = _scorecard_and_growth(spark, source_dir)
    scored = scoring.candidate_scores(scoring.ranking_candidates(card, pcg))
    return scored.select("iso3", "kg_per_capita", "per_capita_growth_5y", "headroom_score", "pcgrowth_score")


def composite_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, card, pcg = _scorecard_and_growth(spark, source_dir)
    comp = scoring.score_candidates(card, pcg)
    return comp.select("iso3", "pcgrowth_score", "headroom_score", "size_score", "population_score", "composite")


def leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, card, pcg = _scorecard_and_growth(spark, source_dir)
    return scoring.leaderboard(scoring.score_candidates(card, pcg), 12)


def market_landscape(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, card, pcg = _scorecard_and_growth(spark, source_dir)
    return scoring.market_landscape(card, pcg)


def trend_series(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, star = _star(spark, source_dir)
    return scoring.trend_series(marts.global_trend(star.fact_coffee))


def _scenarios(src: Sources) -> DataFrame:
    return src.scenarios


def scenario_leaderboards(spark: SparkSession, source_dir: str) -> DataFrame:
    src, _, card, pcg = _scorecard_and_growth(spark, source_dir, with_scenarios=True)
    return scoring.scenario_leaderboards(scoring.with_growth(card, pcg), _scenarios(src), 12)


def weight_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    src, _, card, pcg = _scorecard_and_growth(spark, source_dir, with_scenarios=True)
    return scoring.weight_sensitivity(scoring.with_growth(card, pcg), _scenarios(src), 3)


def rank_changes(spark: SparkSession, source_dir: str, baseline_id: int = 1) -> DataFrame:
    """Each scenario's candidates with their position there and under the baseline scenario."""
    src, _, card, pcg = _scorecard_and_growth(spark, source_dir, with_scenarios=True)
    return scoring.rank_changes(scoring.with_growth(card, pcg), _scenarios(src), baseline_id)


def rank_markets(spark: SparkSession, source_dir: str, scenario_id: int = 1, k: int = 12) -> DataFrame:
    """The ranking end to end: gated, checked star, marts, and the scenario's leaderboard."""
    src, _, card, pcg = _scorecard_and_growth(spark, source_dir, gate=True, checked=True, with_scenarios=True)
    row = src.scenarios.where(F.col("scenario_id") == scenario_id).first()
    if row is None:
        raise ValueError(f"no scenario {scenario_id} in the scenario table")
    strategy = scoring.Strategy.from_row(row)
    return scoring.leaderboard(scoring.score_candidates(card, pcg, strategy), k)


def dashboard_extract(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish the leaderboard, the market landscape and the trend together; the leaderboard's display labels."""
    _, star, card, pcg = _scorecard_and_growth(spark, source_dir)
    scored = stash(scoring.score_candidates(card, pcg), "composites")
    tables = {"leaderboard": scoring.leaderboard(scored, 12), "market_landscape": scoring.market_landscape(card, pcg),
              "trend_series": scoring.trend_series(marts.global_trend(star.fact_coffee))}
    warehouse_for(spark, source_dir, warehouse).replace(tables)
    return scoring.labelled_board(scored, 12)


def backtest_ranking(spark: SparkSession, source_dir: str, as_of: int = 2015, horizon: int = 5) -> DataFrame:
    _, _, star = _star(spark, source_dir)
    past = stash(marts.panel(star.filter_years(as_of)), "panel")
    card = stash(marts.market_scorecard(past), "market_scorecard")
    pcg = stash(marts.per_capita_growth(past), "per_capita_growth")
    ranked = scoring.rank_all(scoring.score_candidates(card, pcg))
    per_capita = marts.consumption_per_capita(marts.panel(star))
    return scoring.backtest_ranking(ranked, per_capita, as_of, horizon)


def strategy_track_record(spark: SparkSession, source_dir: str, horizon: int = 5, k: int = 3) -> DataFrame:
    """How each strategy's best picks of every past year grew over the following years."""
    src, _, star, p = _panel(spark, source_dir, with_scenarios=True)
    return track_record.strategy_track_record(stash(p, "panel"), _scenarios(src), horizon, k)


def walk_forward_weights(spark: SparkSession, source_dir: str, horizon: int = 5, k: int = 3) -> DataFrame:
    """The weights that past picks speak for in every year, tested on the years that follow."""
    p = _panel(spark, source_dir)[3]
    return track_record.walk_forward_weights(stash(p, "panel"), horizon, k)


def double_count_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far repeated source rows move every candidate of the ranking."""
    return double_counts.double_count_impact(*_resolved(spark, source_dir))


# -- profiling ----------------------------------------------------------------------


def profile_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.profile_shape({t: read_raw(spark, source_dir, t) for t in (LONG_SOURCE, SPINE, POPULATION, NAME_RULES)})


def profile_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.profile_panel(_sources(spark, source_dir).observations)


def audit_join_key(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return profile.audit_join_key(src.observations, src.spine_raw)


def find_non_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.find_non_members(read_raw(spark, source_dir, POPULATION), read_raw(spark, source_dir, SPINE))


def key_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.key_difference(read_raw(spark, source_dir, SPINE), read_raw(spark, source_dir, POPULATION))


def alias_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    src, mapping = _mapping(spark, source_dir)
    return profile.alias_spans(src.observations, mapping)


def names_containing(spark: SparkSession, source_dir: str, pattern: str = "Old ") -> DataFrame:
    return profile.names_containing(_sources(spark, source_dir).observations, pattern)


def duplicate_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.duplicate_source_rows(_sources(spark, source_dir).observations)


def stale_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.stale_loads(_sources(spark, source_dir).observations)


def account_for_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every source row, per load and attribute; raises when the fact has another total than the rows it counts."""
    src, res = _resolved(spark, source_dir)
    accounts = stash(profile.account_for_rows(src.observations, res), "accounts")
    profile.assert_accounted(accounts, reshape.build_measure_fact(src.observations, rs.resolved_mapping(res)))
    return accounts


def approx_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.approx_source_profile(_sources(spark, source_dir).observations)


def profile_new_loads(spark: SparkSession, source_dir: str, up_to: int | None = None, warehouse: str | None = None) -> DataFrame:
    """The same profile kept up to date load by load from stored sketches."""
    return incremental.profile_new_loads(warehouse_for(spark, source_dir, warehouse), _sources(spark, source_dir).observations, up_to)


def unit_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.unit_audit(_sources(spark, source_dir).observations)


def _text(c: str):
    return F.col(c).cast("string")


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """A one-page profile of the raw sources: one row per finding, as (section, item, value) text.

    Shapes per table, the long source's extent, the share of correct pairs of its
    own code column, name coverage before rules, non-member population rows and
    overlapping alias spans.
    """
    src, res = _resolved(spark, source_dir)
    shape = profile.profile_shape({t: read_raw(spark, source_dir, t) for t in (LONG_SOURCE, SPINE, POPULATION, NAME_RULES)})
    parts = [
        shape.select(F.lit("shape").alias("section"), F.col("table_name").alias("item"),
                     F.concat_ws(" ", _text("n_rows"), F.lit("rows,"), _text("n_columns"), F.lit("columns")).alias("value")),
        profile.profile_panel(src.observations).select(
            F.lit("panel").alias("section"), F.lit("long source").alias("item"),
            F.format_string("%d rows, %d names, %d codes, years %s-%s", "n_rows", "n_names", "n_codes",
                            _text("min_year"), _text("max_year")).alias("value")),
        profile.join_key_quality(src.observations, src.spine_raw).select(
            F.lit("code key").alias("section"), F.lit("source code to spine iso2").alias("item"),
            F.format_string("%d of %d pairs correct", "ok", "n").alias("value")),
        rs.match_coverage(src.observations, src.spine).agg(
            F.count_if("hit").alias("hits"), F.count(F.lit(1)).alias("n")).select(
            F.lit("coverage").alias("section"), F.lit("names matching the spine before rules").alias("item"),
            F.format_string("%d of %d", "hits", "n").alias("value")),
        profile.find_non_members(src.population, src.spine_raw).select(
            F.lit("non-member").alias("section"), F.col("country_code").alias("item"), F.col("country_name").alias("value")),
        profile.alias_spans(src.observations, rs.resolved_mapping(res)).where("overlaps").select(
            F.lit("alias overlap").alias("section"), F.col("source_name").alias("item"),
            F.concat_ws(" ", F.col("iso3"), _text("first_year"), F.lit("-"), _text("last_year")).alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- incremental --------------------------------------------------------------------


def upsert_facts(spark: SparkSession, source_dir: str, up_to: int | None = None, warehouse: str | None = None) -> DataFrame:
    """Add the loads after the last one applied (up to ``up_to``) to the stored fact; its rows read back."""
    return incremental.apply_loads(warehouse_for(spark, source_dir, warehouse), _sources(spark, source_dir), up_to)


def refresh_published(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bring the published star and marts up to date with newer loads; what changed in each of the eight tables."""
    return refresh.refresh_published(warehouse_for(spark, source_dir, warehouse), _sources(spark, source_dir))


def revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """How loads revised every published consumption figure."""
    src, mapping = _mapping(spark, source_dir)
    return incremental.revision_history(src.observations, mapping)


def fact_changes_since(spark: SparkSession, source_dir: str, after_batch: int = 60) -> DataFrame:
    src, mapping = _mapping(spark, source_dir)
    return incremental.fact_changes_since(src.observations, mapping, after_batch)
