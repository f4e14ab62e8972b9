"""The hand-worked panel from raw rows to the ranking."""

import pytest

from panelmart.operators.resolve import reconciliation_report
from panelmart.plans import marts, scoring
from panelmart.plans.star import build_star, resolve
from tests import fixture_panel as fx


@pytest.fixture(scope="module")
def built(spark):
    src = fx.sources(spark)
    res = resolve(src)
    star = build_star(src, res)
    p = marts.panel(star)
    return src, res, star, p


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_resolution_tiers(built):
    _, res, _, _ = built
    report = reconciliation_report(res).first()
    assert (report.n_names, report.n_exact, report.n_override, report.n_excluded, report.n_unresolved) == (7, 3, 3, 1, 0)
    assert report.excluded_names == ["European Union"]
    tiers = {r.source_name: (r.tier, r.iso3) for r in res.collect()}
    assert tiers["Cote d'Ivoire"] == ("exact", "CIV")
    assert tiers["Yemen (Sanaa)"] == ("override", "YEM")


def test_row_counts(built):
    _, _, star, p = built
    assert star.dim_country.count() == 5
    assert star.fact_coffee.count() == 25
    assert star.fact_population.count() == 8
    assert marts.market_scorecard(p).count() == 5
    assert marts.per_capita_growth(p).count() == 4


def test_world_totals_2020(built):
    _, _, star, _ = built
    trend = by_key(marts.global_trend(star.fact_coffee), "year")
    assert float(trend[2020]["world_consumption_kg"]) == 15_120_000
    assert float(trend[2020]["world_production_kg"]) == 18_000_000
    assert all(trend[y]["world_production_kg"] is None for y in trend if y != 2020)


EXPECTED_SCORECARD = {
    "BRA": (12_000_000, 0.06, 0.148698, 1, 0.870551, 1),
    "CIV": (120_000, 0.005, None, 0.01, 0.757858, 0),
    "TWN": (600_000, None, None, 0.05, 0.757858, None),
    "VNM": (2_400_000, 0.024, 0.319508, 0.2, 1, 0.431818),
    "YEM": (0, 0, -1, 0, 0, 0.034091),
}


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) <= tol


def test_scorecard(built):
    _, _, _, p = built
    card = by_key(marts.market_scorecard(p), "iso3")
    cols = ("market_size_kg", "kg_per_capita", "cagr_5y", "size_score", "growth_score", "population_score")
    for iso3, expected in EXPECTED_SCORECARD.items():
        for col, want in zip(cols, expected):
            assert close(card[iso3][col], want), (iso3, col, card[iso3][col], want)
        assert card[iso3]["latest_year"] == 2020


def test_vietnam_period_growth_differs_from_row_growth(built):
    _, _, star, _ = built
    by_period = {(r.iso3, r.year): r.cagr_5y for r in marts.market_growth_by_period(star.fact_coffee).collect()}
    assert close(by_period[("VNM", 2020)], 0.148698)


EXPECTED_RANKING = [
    ("BRA", 1, 1, 0, 0.7),
    ("VNM", 0.6, 0.8, 0.6, 0.594773),
    ("CIV", None, 0.5, 0.916667, 0.4765),
    ("YEM", -1, 0, 1, 0.305114),
]


def test_default_ranking(built):
    _, _, _, p = built
    card, pcg = marts.market_scorecard(p), marts.per_capita_growth(p)
    comp = scoring.score_candidates(card, pcg)
    rows = by_key(comp, "iso3")
    assert set(rows) == {"BRA", "VNM", "CIV", "YEM"}
    for iso3, growth, pcg_score, headroom, composite in EXPECTED_RANKING:
        r = rows[iso3]
        assert close(r["per_capita_growth_5y"], growth)
        assert close(r["pcgrowth_score"], pcg_score)
        assert close(r["headroom_score"], headroom)
        assert close(r["composite"], composite)
    board = scoring.leaderboard(comp, 12).orderBy("rank").collect()
    assert [r.iso3 for r in board] == [e[0] for e in EXPECTED_RANKING]
    assert [r.rank for r in board] == [1, 2, 3, 4]
    assert board[0].composite == 0.7 and board[0].per_capita_growth_pct == 100.0


def test_backtest_ranks_every_candidate(built):
    _, _, _, p = built
    card, pcg = marts.market_scorecard(p), marts.per_capita_growth(p)
    ranked = scoring.rank_all(scoring.score_candidates(card, pcg)).orderBy("rank").collect()
    assert [r.iso3 for r in ranked] == [e[0] for e in EXPECTED_RANKING]
    assert [r.rank for r in ranked] == [1, 2, 3, 4]
