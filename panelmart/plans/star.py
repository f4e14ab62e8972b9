"""From raw sources to the star: resolution, gate, dimension and two facts.

The resolution is small (one row per distinct source name) but every later
step reads it, so it is stored once: the distinct scan of the long source
and the Python name folding run a single time, and the gate, the builders and
the reports all read the stored result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.operators import reshape
from panelmart.operators.resolve import assert_resolved, resolve_names, resolved_codes, resolved_mapping
from panelmart.session import stash
from panelmart.sources.tables import Sources

DIMENSION = "dim_country"
MEASURE_FACT = "fact_coffee"
PERIOD_FACT = "fact_population"
CORE_TABLES = (DIMENSION, MEASURE_FACT, PERIOD_FACT)


@dataclass
class Star:
    dim_country: DataFrame
    fact_coffee: DataFrame
    fact_population: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {DIMENSION: self.dim_country, MEASURE_FACT: self.fact_coffee, PERIOD_FACT: self.fact_population}

    def filter_years(self, last_year: int) -> "Star":
        """The star as it stood with data up to ``last_year`` (for backtests)."""
        return Star(
            self.dim_country,
            self.fact_coffee.where(F.col("market_year") <= last_year),
            self.fact_population.where(F.col("year") <= last_year),
        )


def resolve(src: Sources, checkpoint: bool = True) -> DataFrame:
    """The resolution of every distinct source name, stored once for reuse."""
    res = resolve_names(src.observations.select("country_name"), src.spine, src.name_rules)
    return stash(res, "resolution") if checkpoint else res


def build_star(src: Sources, resolution: DataFrame, gate: bool = True) -> Star:
    """Dimension and facts from the raw sources; the resolution gate runs first."""
    if gate:
        assert_resolved(resolution)
    mapping = resolved_mapping(resolution)
    codes = resolved_codes(resolution)
    return Star(
        dim_country=reshape.build_dimension(src.spine, codes),
        fact_coffee=reshape.build_measure_fact(src.observations, mapping),
        fact_population=reshape.build_period_fact(src.population, codes),
    )
