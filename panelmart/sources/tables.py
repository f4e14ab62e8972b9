"""Reading the raw source tables of a panel from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelmart.sources.contracts import (
    ingest_long_source,
    ingest_name_rules,
    ingest_population,
    ingest_scenarios,
    ingest_spine,
)
from panelmart.sources.csv import read_csv, read_delimited, read_name_rules, read_with_preamble

LONG_SOURCE = "supply_obs"
SPINE = "area_codes"
POPULATION = "population_wide"
NAME_RULES = "name_overrides"
SCENARIOS = "weight_scenarios"

RAW_TABLES = (LONG_SOURCE, SPINE, POPULATION, NAME_RULES)


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table exactly as stored, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Sources:
    """The raw inputs of one rebuild, each bound to its column contract.

    ``spine_raw`` keeps the spine's stored column names for the profiling
    queries; ``spine`` is its canonical form.
    """

    observations: DataFrame
    spine: DataFrame
    spine_raw: DataFrame
    population: DataFrame
    name_rules: DataFrame
    scenarios: DataFrame | None = None


def load_sources(spark: SparkSession, source_dir: str, with_scenarios: bool = False) -> Sources:
    spine_raw = read_raw(spark, source_dir, SPINE)
    return Sources(
        observations=ingest_long_source(read_raw(spark, source_dir, LONG_SOURCE)),
        spine=ingest_spine(spine_raw),
        spine_raw=spine_raw,
        population=read_raw(spark, source_dir, POPULATION),
        name_rules=ingest_name_rules(read_raw(spark, source_dir, NAME_RULES)),
        scenarios=ingest_scenarios(read_raw(spark, source_dir, SCENARIOS)) if with_scenarios else None,
    )


def load_csv_sources(spark: SparkSession, folder: str) -> Sources:
    """The raw inputs from ``<folder>/<name>.csv``, each a file or a folder of files, as such exports come.

    Observations and name rules are separated by commas, the spine by semicolons, and population files
    have four lines above their header. Spine and rules without line numbers take their order from the
    file. Quoted cells may hold line breaks everywhere, for which one task reads a file, row by row: large
    exports should come as many files.
    """
    path = lambda name: f"{folder.rstrip('/')}/{name}.csv"
    spine_raw = read_delimited(spark, path(SPINE))
    return Sources(
        observations=ingest_long_source(read_csv(spark, path(LONG_SOURCE), multiline=True)),
        spine=ingest_spine(spine_raw),
        spine_raw=spine_raw,
        population=ingest_population(read_with_preamble(spark, path(POPULATION), multiline=True)),
        name_rules=read_name_rules(spark, path(NAME_RULES)),
    )
