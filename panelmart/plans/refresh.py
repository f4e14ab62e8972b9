"""Brings published tables up to date with new loads, recomputing only what those loads reach.

A load changes fact rows of some codes. Only these codes' rows of the marts are computed anew, from the
updated star cut to them; all others are taken over from the published marts. World totals are redone for
the years reached, and the scorecard's scores, which compare all codes, for every code from its stored row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.operators import quality as q
from panelmart.operators.reshape import build_dimension, build_period_fact
from panelmart.operators.resolve import resolved_codes
from panelmart.plans import marts, rebuild
from panelmart.plans.incremental import add_to_fact, read_loads
from panelmart.plans.star import DIMENSION, MEASURE_FACT, PERIOD_FACT, Star
from panelmart.session import stash
from panelmart.sources.tables import Sources
from panelmart.sources.warehouse import Warehouse

#: The published tables and their keys.
KEYS = {
    DIMENSION: ["iso3"], MEASURE_FACT: ["iso3", "market_year"], PERIOD_FACT: ["iso3", "year"],
    "consumption_per_capita": ["iso3", "year"], "market_growth": ["iso3", "year"], "market_scorecard": ["iso3"],
    "global_trend": ["year"], "per_capita_growth": ["iso3"],
}


def refresh_published(wh: Warehouse, src: Sources) -> DataFrame:
    """Apply the loads after the last one recorded; per table the rows inserted and updated, and its rows afterwards.

    An unresolved name or a broken constraint raises before anything is published, and all tables change in
    one commit together with the number of the last load. So a failed run leaves them as they were, and a second
    run finds nothing to do. The spine, the rules and the population are taken as unchanged for codes that are
    published already; after editing those, or where the tables hold different loads, run a full rebuild.
    """
    base = wh.state()
    held = base[2].get(MEASURE_FACT)
    behind = [name for name in KEYS if name not in base[1] or held is None or base[2].get(name) != held]
    if behind:
        raise LookupError(f"no common last load is recorded for {', '.join(behind)}; run a full rebuild first")
    published = {name: wh.read(name) for name in KEYS}
    loads = read_loads(src, after=held)
    if loads.last is None:
        return changes(published, published)
    star, staged = _stage_star(wh, src, published, loads)
    q.assert_no_violations(rebuild.star_checks(star))
    staged |= _stage_marts(wh, published, star, loads)
    wh.commit(staged, rebuild.holding(KEYS, loads.last), base)
    return changes(published, published | {name: wh.spark.read.parquet(path) for name, path in staged.items()})


def _stage_star(wh: Warehouse, src: Sources, published: dict[str, DataFrame], loads) -> tuple[Star, dict[str, str]]:
    """The updated star, written but not published; the dimension and the population change only with new codes."""
    new_codes = stash(resolved_codes(loads.resolution).join(published[DIMENSION], "iso3", "left_anti"), "new-codes")
    tables = {MEASURE_FACT: add_to_fact(published[MEASURE_FACT], loads.fact)}
    if not new_codes.isEmpty():
        tables[DIMENSION] = published[DIMENSION].unionByName(build_dimension(src.spine, new_codes))
        tables[PERIOD_FACT] = published[PERIOD_FACT].unionByName(build_period_fact(src.population, new_codes))
    staged = {name: wh.stage(name, df) for name, df in tables.items()}
    read = lambda name: wh.spark.read.parquet(staged[name]) if name in staged else published[name]
    return Star(read(DIMENSION), read(MEASURE_FACT), read(PERIOD_FACT)), staged


def _stage_marts(wh: Warehouse, published: dict[str, DataFrame], star: Star, loads) -> dict[str, str]:
    """The marts with the rows that the loads reach computed anew, written but not published."""
    reached = stash(loads.fact.select("iso3", "market_year").distinct(), "reached")
    codes, years = reached.select("iso3").distinct(), reached.select("market_year").distinct()
    of = lambda df: df.join(codes, "iso3", "left_semi")
    p = stash(marts.panel(Star(star.dim_country, of(star.fact_coffee), of(star.fact_population))), "panel")

    def merged(name: str, fresh: DataFrame, by: DataFrame, key: str = "iso3") -> DataFrame:
        kept = published[name].select(*fresh.columns).join(by, key, "left_anti")
        return kept.unionByName(fresh)

    trend = marts.global_trend(star.fact_coffee.join(years, "market_year", "left_semi"))
    tables = {
        "consumption_per_capita": merged("consumption_per_capita", marts.consumption_per_capita(p), codes),
        "market_growth": merged("market_growth", marts.market_growth(p), codes),
        "market_scorecard": marts.scaled_scorecard(merged("market_scorecard", marts.latest_markets(p), codes)),
        "global_trend": merged("global_trend", trend, years.withColumnRenamed("market_year", "year"), "year"),
        "per_capita_growth": merged("per_capita_growth", marts.per_capita_growth(p), codes),
    }
    return {name: wh.stage(name, df) for name, df in tables.items()}


def changes(before: dict[str, DataFrame], after: dict[str, DataFrame], keys: dict[str, list[str]] = KEYS) -> DataFrame:
    """Per table: rows with a new key, rows whose key was there with another value, and all rows.

    NULL equals NULL, and doubles are equal within a relative 1e-9. Keys are never NULL in checked tables.
    """
    parts = []
    for name, key in keys.items():
        old, new = before[name], after[name]
        if old is new:
            parts.append(new.agg(F.lit(0).cast("bigint").alias("n_inserted"), F.lit(0).cast("bigint").alias("n_updated"),
                                 F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "*"))
            continue
        others = [f for f in new.schema if f.name not in key]
        was = old.select(*key, F.struct(*[F.col(f.name) for f in others]).alias("_was"))
        differs = F.lit(False)
        for f in others:
            a, b = F.col(f.name), F.col("_was")[f.name]
            same = a.eqNullSafe(b)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                same = same | F.coalesce(F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * 1e-9, F.lit(False))
            differs = differs | ~same
        known = F.col("_was").isNotNull()
        parts.append(new.join(was, key, "left").agg(
            F.count_if(~known).alias("n_inserted"), F.count_if(known & differs).alias("n_updated"),
            F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
