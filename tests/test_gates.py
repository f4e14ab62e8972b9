"""Gates and constraint reports on rows that break them, made up for the tests."""

from decimal import Decimal

import pytest

from panelmart.functions import format_percent, format_score
from panelmart.operators import quality as q
from panelmart.operators import resolve as rs
from panelmart.operators.reshape import build_measure_fact
from panelmart.plans.rebuild import full_rebuild, star_checks
from panelmart.plans.star import Star, build_star, resolve
from tests import fixture_panel as fx


def extra(name, attribute="Domestic Consumption", year=2020, value=1, load=1):
    return ("ZZ", name, year, attribute, "(1000 60 KG BAGS)", Decimal(value), None, load)


def test_gate_names_all_of_many_unresolved_names_and_stores_them(spark):
    names = [f"Nowhere {i}" for i in range(250)]
    src = fx.sources(spark, obs=fx.observations(spark, [extra(n) for n in names]))
    with pytest.raises(rs.UnresolvedNamesError) as err:
        rs.assert_resolved(resolve(src))
    assert sorted(err.value.names) == sorted(names) and all(repr(n) in str(err.value) for n in names)
    assert spark.read.parquet(err.value.path).count() == 250


def broken_star(spark):
    dim = spark.createDataFrame([("AAA", "Alpha", "AA"), ("AAA", "Alfa", "AAX"), (None, None, None)], "iso3 string, country_name string, iso2 string")
    kg = ", ".join(f"{c} decimal(24,4)" for c in ("production_kg", "domestic_consumption_kg"))
    fact = spark.createDataFrame([("BBB", 1900, Decimal(-1), Decimal(1)), ("AAA", 2000, None, None)], f"iso3 string, market_year int, {kg}")
    people = spark.createDataFrame([("AAA", 2000, -5)], "iso3 string, year int, population long")
    return Star(dim, fact, people)


def test_every_constraint_report_shows_violations(spark):
    checks = star_checks(broken_star(spark))
    rows = {name: [r.asDict() for r in df.collect()] for name, df in checks.items()}
    assert {r["table_name"] for r in rows["check_primary_key"]} == {"dim_country"} and len(rows["check_primary_key"]) == 2
    assert any("BBB" in map(str, r.values()) for r in rows["check_foreign_key"])
    positive = lambda name, key: {r[key] for r in rows[name] if r.get("violations", r.get("null_count", 0)) > 0}
    assert len([r for r in rows["check_not_null"] if r["null_count"] > 0]) == 2
    for name in ("check_rules", "check_types"):
        assert sum(r["violations"] for r in rows[name]) >= 1
    with pytest.raises(q.ConstraintError) as err:
        q.assert_no_violations(checks)
    assert spark.read.parquet(err.value.path).select("report").distinct().count() == 5


def test_override_audit_names_every_effect(spark):
    rules = [(1, "Vietnam", "BRA", "map", ""), (2, "Vietnam", "VNM", "map", ""), (3, "Brazil", "BRA", "map", ""), (4, "Nobody", "BRA", "map", ""),
             (5, "Taiwan", "ZZZ", "map", ""), (6, "European Union", None, "exclude", ""), (7, "European Union", "BRA", "map", ""), (8, "Yemen", "YEM", None, "")]
    src = fx.sources(spark)
    table = spark.createDataFrame(rules, "line_no long, source_name string, iso3 string, action string, note string")
    res = rs.resolve_names(src.observations.select("country_name"), src.spine, table)
    found = {r.line_no: r.effect for r in rs.override_audit(table, src.observations, res, src.spine).collect()}
    assert found == {1: "superseded", 2: "applied", 3: "exact", 4: "unseen", 5: "invalid", 6: "applied", 7: "excluded", 8: "ignored"}


def test_labels(spark):
    df = spark.createDataFrame([(0.1234,), (-0.0001,), (None,)], "x double")
    rows = df.select(format_percent("x", 1), format_percent("x", 0), format_score("x")).collect()
    assert [tuple(r) for r in rows] == [("12.3%", "12%", "score 0.12"), ("-0.0%", "-0%", "score -0.00"), (None, None, None)]
