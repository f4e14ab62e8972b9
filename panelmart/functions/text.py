"""Name folding for entity resolution.

A match key is built in five steps: Unicode NFKD decomposition, deletion of every
non-ASCII character (so accented Latin letters lose their accent while letters
such as a stroked L, curly apostrophes and whole non-Latin scripts vanish), lower
casing, replacement of every character other than ``a-z``, ``0-9`` and space by a
space, and collapsing of space runs with a final trim.

Spark has no NFKD function, so the first two steps run in one Arrow-batched
pandas UDF. Callers apply it to *distinct* names only, which keeps the Python
work proportional to the number of entities rather than the number of rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _make_fold_udf():
    # Built inside a function so that cloudpickle ships the code by value:
    # executors can run it without importing this package.
    import unicodedata

    def fold(names: pd.Series) -> pd.Series:
        def one(s):
            if s is None:
                return None
            return unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")

        return names.map(one, na_action="ignore")

    # The fold is deterministic; declaring it otherwise stops the optimizer from
    # copying it into inferred or pushed-down filters, so it runs once per value.
    return F.pandas_udf(fold, T.StringType()).asNondeterministic()


_FOLD = None


def fold_ascii(col: Column | str) -> Column:
    """NFKD-decompose a string column and drop every non-ASCII character."""
    global _FOLD
    if _FOLD is None:
        _FOLD = _make_fold_udf()
    return _FOLD(F.col(col) if isinstance(col, str) else col)


def match_key(col: Column | str) -> Column:
    """The resolution match key of a name column; NULL stays NULL, the key may be empty."""
    folded = F.lower(fold_ascii(col))
    spaced = F.regexp_replace(folded, r"[^a-z0-9 ]", " ")
    return F.trim(F.regexp_replace(spaced, r" +", " "))
