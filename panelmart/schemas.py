"""Declared schemas of the published layers, and catalog views over the table store.

``core`` holds the star, ``marts`` the analytical marts. :func:`define_layers`
creates the two namespaces in the session catalog and points one view per
published table at its current version, so the tables can be queried as
``spark.table("core.fact_coffee")`` or with ``spark.sql``. Views are re-pointed
after every publish; a reader's query sees the version current when it was planned.
:func:`describe_layers` reads every table back by layer and name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.sources.warehouse import Warehouse

MEASURE = "decimal(24,4)"
TOTAL = "decimal(38,4)"

CORE = {
    "dim_country": "iso3 string, country_name string, iso2 string, continent string, region string",
    "fact_coffee": "iso3 string, market_year smallint, production_kg {m}, imports_kg {m}, exports_kg {m}, "
    "domestic_consumption_kg {m}, beginning_stocks_kg {m}, ending_stocks_kg {m}".format(m=MEASURE),
    "fact_population": "iso3 string, year smallint, population bigint",
}

MARTS = {
    "consumption_per_capita": f"iso3 string, country_name string, continent string, year smallint, "
    f"domestic_consumption_kg {MEASURE}, population bigint, kg_per_capita double",
    "market_growth": f"iso3 string, year smallint, consumption {MEASURE}, consumption_5y_ago {MEASURE}, cagr_5y double",
    "market_scorecard": f"iso3 string, country_name string, continent string, latest_year smallint, market_size_kg {MEASURE}, "
    "kg_per_capita double, population bigint, cagr_5y double, size_score double, growth_score double, population_score double",
    "global_trend": f"year smallint, world_consumption_kg {TOTAL}, world_production_kg {TOTAL}",
    "per_capita_growth": "iso3 string, country_name string, continent string, population bigint, "
    "per_capita_5y_ago double, per_capita_now double, per_capita_growth_5y double",
}

LAYERS = {"core": CORE, "marts": MARTS}


def declared(ddl: str) -> list[tuple[str, str]]:
    """Names and types of a declared schema, in order."""
    return [tuple(column.split(" ", 1)) for column in ddl.split(", ")]


def define_layers(spark: SparkSession, warehouse: Warehouse, layers: dict = LAYERS) -> list[str]:
    """Create each layer's namespace with a view per published table in its declared types; returns the views made.

    Older views of a layer are dropped. A namespace that holds tables of its own is left alone and raises,
    since dropping those would delete data.
    """
    made = []
    catalog = warehouse.catalog()
    for layer, tables in layers.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        present = {t.name: t.tableType for t in spark.catalog.listTables(layer) if not t.isTemporary}
        if owned := sorted(name for name, kind in present.items() if kind != "VIEW"):
            raise ValueError(f"namespace {layer} holds tables that are no views: {', '.join(owned)}")
        for name, ddl in tables.items():
            if name not in catalog:
                continue
            paths = catalog[name] if isinstance(catalog[name], list) else [catalog[name]]
            columns = ", ".join(f"CAST(`{c}` AS {kind}) AS `{c}`" for c, kind in declared(ddl))
            source = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{p}`" for p in paths)
            spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {source}")
            made.append(f"{layer}.{name}")
        for name in set(present) - {m.split(".", 1)[1] for m in made if m.startswith(f"{layer}.")}:
            spark.sql(f"DROP VIEW `{layer}`.`{name}`")
    return made


def describe_layers(spark: SparkSession, layers: dict = LAYERS) -> DataFrame:
    """One row per column of every table, read by layer and name: its place, name and type, and the table's rows and NULLs."""
    parts = []
    for layer, tables in layers.items():
        for name in tables:
            table = spark.table(f"`{layer}`.`{name}`")
            counted = table.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(table.columns)])
            columns = F.inline(F.array(*[
                F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"),
                         F.col("n_rows"), F.col(f"_{i}").alias("n_nulls")) for i, (c, kind) in enumerate(table.dtypes)]))
            parts.append(counted.select(columns).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
