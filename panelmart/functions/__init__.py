"""Column expressions used inside the operators: match keys, guarded ratios, rounding."""

from panelmart.functions.numeric import (
    cagr,
    format_percent,
    format_score,
    pct_change,
    round_places,
    safe_ratio,
)
from panelmart.functions.text import fold_ascii, match_key

__all__ = [
    "cagr",
    "fold_ascii",
    "format_percent",
    "format_score",
    "match_key",
    "pct_change",
    "round_places",
    "safe_ratio",
]
