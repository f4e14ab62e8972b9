"""Guarded arithmetic for the marts and the display rounding of the serving queries.

Ratios are computed as doubles: dividing two wide decimals in Spark keeps too few
fractional digits (one kilogram over three million people would round to zero),
and a zero denominator must give NULL rather than an error or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double when ``den > 0``, otherwise NULL."""
    num, den = _c(num), _c(den)
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def cagr(now, base, periods: int) -> Column:
    """Compound growth ``(now / base) ** (1 / periods) - 1``.

    NULL unless ``base > 0`` and ``now >= 0``; a fall to zero gives -1. A negative
    current value gives NULL, since a fractional power of a negative ratio is not a
    real number.
    """
    now, base = _c(now), _c(base)
    ratio = now.cast("double") / base.cast("double")
    return F.when((base > 0) & (now >= 0), F.pow(ratio, F.lit(1.0 / periods)) - F.lit(1.0))


def pct_change(now, base) -> Column:
    """Cumulative change ``now / base - 1`` as a double; NULL unless ``base > 0``."""
    now, base = _c(now), _c(base)
    return F.when(base > 0, now.cast("double") / base.cast("double") - F.lit(1.0))


def round_places(x, places: int) -> Column:
    """Round a double to ``places`` decimals as ``rint(x * 10**places) / 10**places``.

    Ties go to the even neighbour of the scaled binary value, which is what NumPy
    does: 1.015 gives 1.01 and 0.125 gives 0.12.
    """
    scale = float(10**places)
    return F.rint(_c(x).cast("double") * F.lit(scale)) / F.lit(scale)


def format_percent(x, places: int = 1) -> Column:
    """A share as a percent label such as ``'12.5%'``; NULL stays NULL."""
    return F.when(_c(x).isNotNull(), F.concat(F.format_string(f"%.{places}f", round_places(_c(x) * 100.0, places)), F.lit("%")))


def format_score(x, places: int = 2) -> Column:
    """A score as a label such as ``'score 0.72'``; NULL stays NULL."""
    return F.when(_c(x).isNotNull(), F.concat(F.lit("score "), F.format_string(f"%.{places}f", round_places(x, places))))
