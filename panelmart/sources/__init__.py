"""Sources and sinks: raw tables, column contracts, delimited readers, the atomic table store."""

from panelmart.sources.contracts import (
    ContractError,
    bind,
    canonicalize_headers,
    ingest_long_source,
    ingest_spine,
    period_columns,
    require_columns,
)
from panelmart.sources.tables import Sources, load_sources, read_raw

__all__ = [
    "ContractError",
    "Sources",
    "bind",
    "canonicalize_headers",
    "ingest_long_source",
    "ingest_spine",
    "load_sources",
    "period_columns",
    "read_raw",
    "require_columns",
]
