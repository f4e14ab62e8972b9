"""Column contracts: bind raw columns by name, cast them, require the essential ones.

A contract is an ordered list of :class:`Field`. Binding never relies on column
positions: every output column is looked up by name, cast to its declared type,
or added as a typed NULL when it is optional and absent. A missing required
column fails at plan time, before any job runs, with the column named.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ContractError(ValueError):
    """A source does not satisfy its column contract."""


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    required: bool = False


# The raw long observations, one row per reported value.
LONG_SOURCE = (
    Field("country_code", "string"),
    Field("country_name", "string", required=True),
    Field("market_year", "smallint", required=True),
    Field("attribute_description", "string", required=True),
    Field("unit_description", "string"),
    Field("value", "decimal(18,4)", required=True),
    Field("reporting_area", "string"),
    Field("load_batch", "int"),
    Field("loaded_at", "timestamp_ntz"),
)

# The canonical spine after header canonicalisation.
SPINE = (
    Field("line_no", "bigint"),
    Field("iso3", "string", required=True),
    Field("country_name", "string", required=True),
    Field("iso2", "string"),
    Field("continent", "string"),
    Field("region", "string"),
)

# Accepted spine header spellings, compared after trimming, upper-casing and
# turning '_' into a space. Headers not listed (such as geo_shape) are left out.
SPINE_HEADER_ALIASES = {
    "LINE NO": "line_no",
    "ISO3 CODE": "iso3",
    "ISO3CODE": "iso3",
    "LABEL EN": "country_name",
    "ISO2 CODE": "iso2",
    "ISO2CODE": "iso2",
    "CONTINENT": "continent",
    "REGION": "region",
}

# Curated name rules.
NAME_RULES = (
    Field("line_no", "bigint", required=True),
    Field("source_name", "string", required=True),
    Field("iso3", "string"),
    Field("action", "string", required=True),
    Field("note", "string"),
)

# Ranking strategies: four weights and a population floor.
SCENARIOS = (
    Field("scenario_id", "bigint", required=True),
    Field("scenario_name", "string"),
    Field("w_growth", "double", required=True),
    Field("w_headroom", "double", required=True),
    Field("w_size", "double", required=True),
    Field("w_population", "double", required=True),
    Field("min_population", "bigint", required=True),
)


def require_columns(df: DataFrame, names, source: str = "source") -> None:
    """Fail, naming every absent column, when ``df`` lacks one of ``names``."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ContractError(f"{source}: required column(s) missing: {', '.join(missing)}")


def bind(df: DataFrame, contract, source: str = "source") -> DataFrame:
    """Select the contract's columns by name, cast to their types, add absent optional ones as NULL."""
    require_columns(df, [f.name for f in contract if f.required], source)
    cols = []
    for f in contract:
        if f.name in df.columns:
            cols.append(F.col(f"`{f.name}`").cast(f.type).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.type).alias(f.name))
    return df.select(*cols)


def canonical_header(name: str) -> str:
    """Trim, upper-case and turn '_' into a space: the form header aliases are keyed on."""
    return name.strip().upper().replace("_", " ")


def canonicalize_headers(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Rename columns whose canonical header has an alias; drop the rest.

    The first column to claim a target name keeps it, so a file with two
    spellings of one header yields a single column.
    """
    cols, taken = [], set()
    for c in df.columns:
        target = aliases.get(canonical_header(c))
        if target is not None and target not in taken:
            taken.add(target)
            cols.append(F.col(f"`{c}`").alias(target))
    return df.select(*cols)


def ingest_long_source(df: DataFrame) -> DataFrame:
    """The raw long observations bound to their contract, every row kept as delivered.

    Headers may differ in case and have spaces for underscores (``Country_Name``, ``MARKET YEAR``).
    """
    return bind(canonicalize_headers(df, {canonical_header(f.name): f.name for f in LONG_SOURCE}), LONG_SOURCE, "long source")


def ingest_population(df: DataFrame) -> DataFrame:
    """The wide population table with lower-case, underscored headers; unnamed columns are left out."""
    named = [c for c in df.columns if c.strip()]
    out = df.select(*[F.col(f"`{c}`").alias(canonical_header(c).lower().replace(" ", "_")) for c in named])
    require_columns(out, ["country_code"], "population")
    return out


def ingest_spine(df: DataFrame) -> DataFrame:
    """The spine under any accepted header spelling, without the geometry column.

    ``iso3`` and ``country_name`` are required; ``iso2``, ``continent`` and
    ``region`` become NULL strings when absent. Values are kept unchanged. When
    the source has no line number column, the physical order of a single-file
    source is used instead.
    """
    renamed = canonicalize_headers(df, SPINE_HEADER_ALIASES)
    if "line_no" not in renamed.columns:
        renamed = renamed.withColumn("line_no", F.monotonically_increasing_id())
    return bind(renamed, SPINE, "spine")


def ingest_name_rules(df: DataFrame) -> DataFrame:
    return bind(df, NAME_RULES, "name rules")


def ingest_scenarios(df: DataFrame) -> DataFrame:
    return bind(df, SCENARIOS, "scenarios")


def period_columns(df: DataFrame, pattern: str = r"^y?(\d{4})$") -> list[str]:
    """Names of the wide table's period columns (four digits, with or without a ``y``, by default)."""
    import re

    rx = re.compile(pattern)
    return [c for c in df.columns if rx.match(c.strip())]
