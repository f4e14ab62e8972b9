"""Edge cases of resolution, reshaping, scoring and rounding."""

from decimal import Decimal

import pytest


from panelmart.functions import cagr, match_key, round_places, safe_ratio
from panelmart.operators import reshape
from panelmart.operators.resolve import UnresolvedNamesError, assert_resolved, resolve_names, spine_lookup
from panelmart.plans import marts, scoring
from panelmart.plans.star import build_star, resolve
from panelmart.sources.contracts import ingest_name_rules, ingest_spine
from tests import fixture_panel as fx


def keys(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    return [r.k for r in df.select(match_key("n").alias("k")).collect()]


def test_match_key_folding(spark):
    # Curly apostrophe and stroked L vanish, accents fold, non-Latin scripts give an empty key.
    got = keys(spark, ["Côte d’Ivoire", "Côte d'Ivoire", "Straße", "Łódź", "中国", None, "  North--Rakaka. "])
    assert got == ["cote divoire", "cote d ivoire", "strae", "odz", "", None, "north rakaka"]


def test_match_key_is_idempotent(spark):
    first = keys(spark, ["Saint-Mikaka", "Kingdom of Markaka (former)", "Sélkaka"])
    assert keys(spark, first) == first


def spine_df(spark, rows):
    return ingest_spine(spark.createDataFrame(rows, "line_no bigint, iso3_code string, label_en string, iso2_code string"))


def rules_df(spark, rows):
    return ingest_name_rules(spark.createDataFrame(rows, "line_no bigint, source_name string, iso3 string, action string, note string"))


def names_df(spark, names):
    return spark.createDataFrame([(n,) for n in names], "country_name string")


def test_exclusion_beats_exact_match_and_exact_beats_mapping(spark):
    spine = spine_df(spark, [(1, "AAA", "Alpha", "AA"), (2, "BBB", "Beta", "BB")])
    rules = rules_df(spark, [(1, "Alpha", None, "exclude", ""), (2, "Beta", "AAA", "map", ""), (3, "Alpha", "BBB", "map", "")])
    res = {r.source_name: (r.tier, r.iso3) for r in resolve_names(names_df(spark, ["Alpha", "Beta"]), spine, rules).collect()}
    assert res == {"Alpha": ("excluded", None), "Beta": ("exact", "BBB")}


def test_last_label_wins_in_lookup_first_line_wins_in_dimension(spark):
    spine = spine_df(spark, [(1, "AAA", "Gamma", "AA"), (2, "BBB", "GAMMA", "BB"), (3, "AAA", "Gamma old", "A1")])
    assert {r.match_key: r.iso3 for r in spine_lookup(spine).collect()}["gamma"] == "BBB"
    dim = reshape.build_dimension(spine, spark.createDataFrame([("AAA",)], "iso3 string")).first()
    assert (dim.country_name, dim.iso2) == ("Gamma", "AA")


def test_last_mapping_line_wins_and_unknown_actions_are_ignored(spark):
    spine = spine_df(spark, [(1, "AAA", "Alpha", "AA"), (2, "BBB", "Beta", "BB")])
    rules = rules_df(spark, [(1, "Alfa", "AAA", "map", ""), (2, "Alfa", "BBB", "map", ""), (3, "Betta", "AAA", "Map", ""),
                             (4, "Betta", None, " exclude", "")])
    res = {r.source_name: (r.tier, r.iso3) for r in resolve_names(names_df(spark, ["Alfa", "Betta"]), spine, rules).collect()}
    assert res == {"Alfa": ("override", "BBB"), "Betta": ("unresolved", None)}


def test_gate_names_every_unresolved_name_even_if_unused(spark):
    spine = spine_df(spark, [(1, "AAA", "Alpha", "AA")])
    rules = rules_df(spark, [(1, "Omega", "ZZZ", "map", "target not in the spine")])
    res = resolve_names(names_df(spark, ["Alpha", "Omega", "Nowhere", "中国"]), spine, rules)
    with pytest.raises(UnresolvedNamesError) as err:
        assert_resolved(res)
    assert err.value.total == 3
    assert "'Omega' (mapping rule targets 'ZZZ'" in str(err.value) and "'Nowhere'" in str(err.value)


def test_blank_value_sums_to_zero_and_missing_attribute_is_null(spark):
    extra = [("ZZ", "Brazil", 2016, "Imports", "(1000 60 KG BAGS)", None, None, 1)]
    src = fx.sources(spark, obs=fx.observations(spark, extra))
    star = build_star(src, resolve(src))
    row = star.fact_coffee.where("iso3 = 'BRA' AND market_year = 2016").first()
    assert row.imports_kg == Decimal("0.0000") and row.exports_kg is None


def test_two_names_of_one_code_add_up(spark):
    extra = [("ZZ", "Yemen (Sanaa)", 2018, "Domestic Consumption", "(1000 60 KG BAGS)", Decimal(1), None, 2)]
    src = fx.sources(spark, obs=fx.observations(spark, extra))
    star = build_star(src, resolve(src))
    row = star.fact_coffee.where("iso3 = 'YEM' AND market_year = 2018").first()
    assert row.domestic_consumption_kg == Decimal(6 * 60000)


def test_population_is_truncated_and_blank_cells_dropped(spark):
    wide = spark.createDataFrame([("AAA", 12.9, None), ("BBB", -3.7, 5.0)], "country_code string, y2019 double, y2020 double")
    got = sorted((r.country_code, r.year, r.population) for r in reshape.unpivot_periods(wide).collect())
    assert got == [("AAA", 2019, 12), ("BBB", 2019, -3), ("BBB", 2020, 5)]


def test_guarded_ratios(spark):
    df = spark.createDataFrame([(Decimal(1), 3_000_000, Decimal(0)), (Decimal(1), 0, Decimal(-1))],
                               "kg decimal(24,4), pop bigint, now decimal(24,4)")
    rows = df.select(safe_ratio("kg", "pop").alias("r"), cagr("now", "kg", 5).alias("g")).collect()
    assert abs(rows[0].r - 1 / 3_000_000) < 1e-15 and rows[1].r is None
    assert rows[0].g == -1.0 and rows[1].g is None


def test_rounding_follows_the_scaled_binary_value(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (None,)], "x double")
    assert [r.y for r in df.select(round_places("x", 2).alias("y")).collect()] == [1.01, 0.12, None]


def test_single_entity_scores(spark):
    card = spark.createDataFrame(
        [("AAA", "A", "X", 2020, Decimal(5), 1.5, 10, None)],
        "iso3 string, country_name string, continent string, latest_year smallint, domestic_consumption_kg decimal(24,4), "
        "kg_per_capita double, population bigint, cagr_5y double",
    )
    p = card.withColumnRenamed("latest_year", "market_year")
    sc = marts.market_scorecard(p).first()
    assert (sc.size_score, sc.growth_score, sc.population_score) == (None, None, None)
    pcg = spark.createDataFrame([("AAA", 0.2)], "iso3 string, per_capita_growth_5y double")
    scored = scoring.candidate_scores(scoring.ranking_candidates(marts.market_scorecard(p), pcg, 1)).first()
    assert (scored.headroom_score, scored.pcgrowth_score) == (1.0, 0.0)


def test_all_zero_weights_give_zero_and_scaling_weights_keeps_composite(spark):
    src = fx.sources(spark)
    p = marts.panel(build_star(src, resolve(src)))
    card, pcg = marts.market_scorecard(p), marts.per_capita_growth(p)
    zero = scoring.score_candidates(card, pcg, scoring.Strategy(0, 0, 0, 0, 20_000_000))
    assert {r.composite for r in zero.collect()} == {0.0}
    base = {r.iso3: r.composite for r in scoring.score_candidates(card, pcg).collect()}
    halved = {r.iso3: r.composite for r in scoring.score_candidates(card, pcg, scoring.Strategy(0.2, 0.15, 0.075, 0.075)).collect()}
    assert all(abs(base[k] - halved[k]) < 1e-12 for k in base)


def test_population_floor_is_inclusive_for_candidates_strict_for_landscape(spark):
    card = spark.createDataFrame([("AAA", "A", "X", 5_000_000, Decimal(1), 0.5, 0.1, 0.1, 0.1)],
                                 "iso3 string, country_name string, continent string, population bigint, market_size_kg decimal(24,4), "
                                 "kg_per_capita double, size_score double, growth_score double, population_score double")
    pcg = spark.createDataFrame([("AAA", 0.3)], "iso3 string, per_capita_growth_5y double")
    assert scoring.ranking_candidates(card, pcg, 5_000_000).count() == 1
    assert scoring.market_landscape(card, pcg, 5_000_000).count() == 0


def test_equal_composites_are_ordered_by_code(spark):
    df = spark.createDataFrame([("BBB", "b", 0.5, None, None, Decimal(1), 1), ("AAA", "a", 0.5 + 1e-12, None, None, Decimal(1), 1)],
                               "iso3 string, country_name string, composite double, per_capita_growth_5y double, "
                               "kg_per_capita double, market_size_kg decimal(24,4), population bigint")
    board = scoring.leaderboard(df, 12).orderBy("rank").collect()
    assert [r.iso3 for r in board] == ["AAA", "BBB"]
    assert board[0].per_capita_growth_pct is None


def test_unit_factor_error_fails_magnitude_check(spark):
    from panelmart.operators.quality import check_magnitude

    src = fx.sources(spark)
    star = build_star(src, resolve(src))
    trend = marts.global_trend(star.fact_coffee)
    assert check_magnitude(trend, 2020, 1e7, 2e7).first().passed
    wrong = marts.global_trend(reshape.build_measure_fact(src.observations, star_mapping(src), factor=1000))
    assert not check_magnitude(wrong, 2020, 1e7, 2e7).first().passed
    assert not check_magnitude(trend, 1999, 1e7, 2e7).first().passed


def star_mapping(src):
    from panelmart.operators.resolve import resolved_mapping

    return resolved_mapping(resolve(src))


def test_window_is_partitioned_by_entity(spark):
    src = fx.sources(spark)
    plan = marts.panel(build_star(src, resolve(src)))._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "SinglePartition" not in plan.split("Window")[1][:400]


def test_unresolved_names_report_reasons(spark):
    from panelmart.operators.resolve import unresolved_names

    spine = spine_df(spark, [(1, "AAA", "Alpha", "AA")])
    rules = rules_df(spark, [(1, "Omega", None, "map", "")])
    rows = {r.source_name: r.reason for r in unresolved_names(resolve_names(names_df(spark, ["Omega", "Nowhere"]), spine, rules)).collect()}
    assert rows == {"Omega": "bad override", "Nowhere": "no match"}


def test_alias_overlap_flags_only_overlapping_names(spark):
    from panelmart.operators.profile import alias_spans

    obs = spark.createDataFrame([("a", 2000), ("a", 2003), ("b", 2003), ("b", 2005), ("c", 2007)], "country_name string, market_year int")
    mapping = spark.createDataFrame([("a", "X"), ("b", "X"), ("c", "X")], "source_name string, iso3 string")
    got = {r.source_name: r.overlaps for r in alias_spans(obs, mapping).collect()}
    assert got == {"a": True, "b": True, "c": False}



def test_scenarios_rank_alike_however_candidates_are_dealt(spark):
    base = spark.createDataFrame(
        [(f"C{i:02}", f"Name {i}", "X", 10 * i, i * 7 % 11, float(i * 5 % 13), i / 30, 0.0, i / 30, (i * 3 % 17) / 10) for i in range(30)],
        "iso3 string, country_name string, continent string, population long, market_size_kg int, kg_per_capita double,"
        "size_score double, growth_score double, population_score double, per_capita_growth_5y double")
    scenarios = spark.createDataFrame(
        [(1, .4, .3, .2, .1, 50), (2, 1., 0., 0., 0., 0), (3, 0., 0., 0., 0., 100), (4, 1., 1., 1., 1., 10_000)],
        "scenario_id long, w_growth double, w_headroom double, w_size double, w_population double, min_population long")
    found = {}
    for row in scoring.scenario_leaderboards(base, scenarios, 5).collect():
        found.setdefault(row["scenario_id"], []).append((row["rank"], row["iso3"]))
    assert set(found) == {1, 2, 3}  # no candidate reaches the floor of the fourth
    for s in scenarios.where("scenario_id < 4").collect():
        kept = base.where(f"population >= {s['min_population']}")
        alone = scoring.composite_scores(scoring.candidate_scores(kept), scoring.Strategy.from_row(s))
        assert sorted(found[s["scenario_id"]]) == [(r["rank"], r["iso3"]) for r in scoring.leaderboard(alone, 5).orderBy("rank").collect()]
