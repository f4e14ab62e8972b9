"""Validated, all-or-nothing rebuilds of the star and the marts.

A rebuild never touches what readers see until everything is ready:

1. resolve names and run the resolution gate (nothing written yet);
2. build the three core tables and write them to new, unpublished versions;
3. run every constraint check on those written versions (cheap Parquet scans,
   instead of recomputing the star once per check) and stop on a violation;
4. compute the marts from the written core tables and write them too;
5. publish all tables with one catalog commit, which also records the last load in them.

A run that fails or stops anywhere leaves the previously published tables
readable and unchanged, and a rerun produces the same tables as one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.operators import quality as q
from panelmart.plans import marts
from panelmart.plans.star import DIMENSION, MEASURE_FACT, PERIOD_FACT, Star, build_star, resolve
from panelmart.sources.tables import Sources
from panelmart.sources.warehouse import Warehouse


def star_checks(star: Star) -> dict[str, DataFrame]:
    """Every constraint report of the core tables, keyed by check name."""
    dim, fact, pop = star.dim_country, star.fact_coffee, star.fact_population
    return {
        "check_primary_key": q.check_primary_key({
            DIMENSION: (dim, ["iso3"]),
            MEASURE_FACT: (fact, ["iso3", "market_year"]),
            PERIOD_FACT: (pop, ["iso3", "year"]),
        }),
        "check_foreign_key": q.check_foreign_key({MEASURE_FACT: fact, PERIOD_FACT: pop}, dim),
        "check_not_null": q.check_not_null({
            DIMENSION: (dim, ["iso3", "country_name"]),
            MEASURE_FACT: (fact, ["iso3", "market_year"]),
            PERIOD_FACT: (pop, ["iso3", "year"]),
        }),
        "check_rules": q.check_rules({
            MEASURE_FACT: (fact, [
                ("year_range", q.year_between("market_year")),
                ("production_non_negative", q.non_negative("production_kg")),
                ("consumption_non_negative", q.non_negative("domestic_consumption_kg")),
            ]),
            PERIOD_FACT: (pop, [
                ("year_range", q.year_between("year")),
                ("population_non_negative", q.non_negative("population")),
            ]),
        }),
        "check_types": q.check_types({
            DIMENSION: (dim, [("iso3_width", q.fits_width("iso3", 3)), ("iso2_width", q.fits_width("iso2", 2))]),
            MEASURE_FACT: (fact, [("year_fits_smallint", q.fits_integer(fact, "market_year", 16))]),
            PERIOD_FACT: (pop, [
                ("year_fits_smallint", q.fits_integer(pop, "year", 16)),
                ("population_fits_bigint", q.fits_integer(pop, "population", 64)),
            ]),
        }),
    }


def _stage_star(wh: Warehouse, star: Star) -> tuple[dict[str, str], Star]:
    staged = {name: wh.stage(name, df) for name, df in star.tables().items()}
    read = {name: wh.spark.read.parquet(path) for name, path in staged.items()}
    return staged, Star(read[DIMENSION], read[MEASURE_FACT], read[PERIOD_FACT])


def stage_validated_star(wh: Warehouse, src: Sources) -> tuple[dict[str, str], Star]:
    """Resolve with the gate, build, write unpublished versions and check them."""
    resolution = resolve(src)
    star = build_star(src, resolution, gate=True)
    staged, written = _stage_star(wh, star)
    q.assert_no_violations(star_checks(written))
    return staged, written


def holding(names, last_load: int | None) -> dict[str, int]:
    """The record, for a commit, that these tables hold all loads up to ``last_load``."""
    return {} if last_load is None else {name: last_load for name in names}


def last_load(src: Sources) -> int | None:
    """The greatest load number among the observations."""
    return src.observations.agg(F.max("load_batch")).first()[0]


def publish_star(wh: Warehouse, src: Sources) -> DataFrame:
    """Build, validate and publish the three core tables; returns their published row counts."""
    staged, _ = stage_validated_star(wh, src)
    wh.commit(staged, holding(staged, last_load(src)))
    return published_counts(wh, list(staged))


def stage_marts(wh: Warehouse, star: Star) -> dict[str, str]:
    """Write the five marts as unpublished versions; the later ones read the first two back."""
    staged = {
        "consumption_per_capita": wh.stage("consumption_per_capita", marts.consumption_per_capita(marts.panel(star))),
        "market_growth": wh.stage("market_growth", marts.market_growth(marts.with_row_growth(star.fact_coffee))),
    }
    p = marts.panel_from_marts(*(wh.spark.read.parquet(path) for path in staged.values()))
    later = {
        "market_scorecard": marts.market_scorecard(p),
        "global_trend": marts.global_trend(star.fact_coffee),
        "per_capita_growth": marts.per_capita_growth(p),
    }
    return staged | {name: wh.stage(name, df) for name, df in later.items()}


def publish_marts(wh: Warehouse) -> DataFrame:
    """Recompute the five marts from the published star and replace them together."""
    star = Star(wh.read(DIMENSION), wh.read(MEASURE_FACT), wh.read(PERIOD_FACT))
    held = wh.last_batch(MEASURE_FACT)
    staged = stage_marts(wh, star)
    wh.commit(staged, holding(staged, held))
    return published_counts(wh, list(staged))


def full_rebuild(wh: Warehouse, src: Sources) -> DataFrame:
    """Resolve, build, validate, write the star and the marts, then publish all eight at once."""
    staged, written = stage_validated_star(wh, src)
    staged.update(stage_marts(wh, written))
    wh.commit(staged, holding(staged, last_load(src)))
    return published_counts(wh, list(staged))


def published_counts(wh: Warehouse, names: list[str]) -> DataFrame:
    """Row counts of published tables, read back from the catalog."""
    return q.table_counts({name: wh.read(name) for name in names})
