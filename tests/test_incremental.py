"""Bringing stored tables up to date: reruns, failures half-way, new codes and parts that arrive during a merge."""

from decimal import Decimal

import pytest

from panelmart.operators.quality import ConstraintError
from panelmart.operators.reshape import build_measure_fact
from panelmart.operators.resolve import UnresolvedNamesError, resolved_mapping
from panelmart.plans.marts import regional_rollup
from panelmart.plans.rebuild import full_rebuild, publish_marts, publish_star
from panelmart.plans.refresh import  refresh_published
from panelmart.plans.star import build_star, resolve
from panelmart.plans.track_record import latest_by_year
from tests import fixture_panel as fx


def row(name, value=7, year=2020, attribute="Domestic Consumption", load=2):
    return ("ZZ", name, year, attribute, "(1000 60 KG BAGS)", None if value is None else Decimal(value), None, load)


NEWS = [row("Brazil"), row("Brazil", year=1999), row("Switzerland"), row("Taiwan", None, attribute="Imports"), row("Yemen", 3, load=3)]


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_a_missing_region_is_no_total(spark):
    spine = [*fx.SPINE[:-1], (6, "CHE", "Switzerland", "CH", None, None)]
    src = fx.sources(spark, obs=fx.observations(spark, NEWS), spine=spine)
    star = build_star(src, resolve(src))
    got = {(r.level, r.continent, r.region): r for r in regional_rollup(star).where("year = 2020").collect()}
    assert got["region", None, None].n_codes == got["continent", None, None].n_codes == 1
    world = got["world", None, None]
    assert world.n_codes == 6 and world.population == 363_000_000  # Taiwan has none and lowers neither side
    assert world.kg_per_capita == pytest.approx((float(world.consumption_kg) - 600_000) / 363_000_000)


def test_latest_rows_by_year_bridge_gaps(spark):
    panel = spark.createDataFrame([("A", 2000), ("A", 2003), ("B", 2002), ("B", 2009)], "iso3 string, market_year smallint")
    years = spark.createDataFrame([(y,) for y in (2000, 2002, 2003, 2004)], "as_of smallint")
    got = sorted((r.as_of, r.iso3, r.market_year) for r in latest_by_year(panel, years).collect())
    assert got == [(2000, "A", 2000), (2002, "A", 2000), (2002, "B", 2002), (2003, "A", 2003), (2003, "B", 2002), (2004, "A", 2003), (2004, "B", 2002)]
