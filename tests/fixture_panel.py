"""A small hand-worked panel: six areas, seven source names, two years of population.

All names and numbers are made up for the tests; expected values were worked
out by hand from the definitions of the marts and scores.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from panelmart.sources.contracts import ingest_long_source, ingest_name_rules, ingest_spine
from panelmart.sources.tables import Sources

SPINE = [
    (1, "BRA", "Brazil", "BR", "Americas", "South America"),
    (2, "CIV", "Côte d'Ivoire", "CI", "Africa", "Western Africa"),
    (3, "VNM", "Viet Nam", "VN", "Asia", "South-eastern Asia"),
    (4, "YEM", "Yemen", "YE", "Asia", "Western Asia"),
    (5, "TWN", "Taiwan, China", "TW", "Asia", "Eastern Asia"),
    (6, "CHE", "Switzerland", "CH", "Europe", "Western Europe"),
]

RULES = [
    (1, "Vietnam", "VNM", "map", "spelling"),
    (2, "Taiwan", "TWN", "map", "short form"),
    (3, "Yemen (Sanaa)", "YEM", "map", 'former name, "north"'),
    (4, "European Union", None, "exclude", "aggregate, not an area"),
]

CONSUMPTION = {
    "Brazil": {2015: 100, 2016: 110, 2017: 120, 2018: 130, 2019: 140, 2020: 200},
    "Cote d'Ivoire": {2015: 0, 2016: 1, 2017: 1, 2018: 1, 2019: 1, 2020: 2},
    "Vietnam": {2014: 10, 2015: 20, 2017: 20, 2018: 20, 2019: 20, 2020: 40},
    "Yemen (Sanaa)": {2015: 5, 2016: 5, 2017: 5},
    "Yemen": {2018: 5, 2019: 5, 2020: 0},
    "Taiwan": {2020: 10},
    "European Union": {2020: 500},
}

POPULATION_MILLIONS = {"BRA": (200, 200), "CIV": (20, 24), "VNM": (80, 100), "YEM": (25, 30), "CHE": (8, 9), "WLD": (7000, 7800)}

OBS_DDL = (
    "country_code string, country_name string, market_year smallint, attribute_description string, "
    "unit_description string, value decimal(18,4), reporting_area string, load_batch int"
)


def observations(spark: SparkSession, extra=()):
    rows = []
    for name, series in CONSUMPTION.items():
        for year, v in series.items():
            rows.append(("ZZ", name, year, "Domestic Consumption", "(1000 60 KG BAGS)", Decimal(v), None, 1))
    rows.append(("BR", "Brazil", 2020, "Production", "(1000 60 KG BAGS)", Decimal(300), None, 1))
    rows.append(("BR", "Brazil", 2020, "Arabica Production", "(1000 60 KG BAGS)", Decimal(200), None, 1))
    rows.extend(extra)
    return spark.createDataFrame(rows, OBS_DDL)


def population(spark: SparkSession):
    cols = ["country_name", "country_code", "indicator_name", "indicator_code"] + [f"y{y}" for y in range(2014, 2021)]
    rows = []
    for code, (p2015, p2020) in POPULATION_MILLIONS.items():
        cells = {2015: p2015 * 1e6, 2020: p2020 * 1e6}
        rows.append((code.title(), code, "Population", "POP") + tuple(cells.get(y) for y in range(2014, 2021)))
    ddl = ", ".join(f"{c} string" for c in cols[:4]) + ", " + ", ".join(f"{c} double" for c in cols[4:])
    return spark.createDataFrame(rows, ddl)


def sources(spark: SparkSession, obs=None, spine=None, rules=None, pop=None) -> Sources:
    spine_df = spark.createDataFrame(
        spine or SPINE, "line_no bigint, iso3_code string, label_en string, iso2_code string, continent string, region string"
    )
    rules_df = spark.createDataFrame(rules or RULES, "line_no bigint, source_name string, iso3 string, action string, note string")
    return Sources(
        observations=ingest_long_source(obs if obs is not None else observations(spark)),
        spine=ingest_spine(spine_df),
        spine_raw=spine_df,
        population=pop if pop is not None else population(spark),
        name_rules=ingest_name_rules(rules_df),
    )
