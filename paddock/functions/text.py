"""Accent- and case-folding of names for search.

Spark has no Unicode normalization function, so folding runs as a vectorized
(Arrow-batched) pandas UDF. It is a per-value helper; the search itself is a
Spark filter. The UDF is built by a factory so its code travels with the task
and executors need not import this package.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SPACES = re.compile(r" +")


def fold_text(text: str | None) -> str | None:
    """Canonical decomposition, combining marks removed, lower case, trimmed, runs of
    spaces collapsed. Letters without a decomposition (such as ``ø``) are kept."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _SPACES.sub(" ", stripped.lower().strip(" "))


def _make_fold_udf():
    import re as re_
    import unicodedata as ud

    spaces = re_.compile(r" +")

    def fold(text: str) -> str:
        decomposed = ud.normalize("NFD", text)
        stripped = "".join(ch for ch in decomposed if not ud.combining(ch))
        return spaces.sub(" ", stripped.lower().strip(" "))

    @F.pandas_udf(StringType())
    def fold_values(values: pd.Series) -> pd.Series:
        return values.map(fold, na_action="ignore")

    return fold_values


def fold_text_column(col: Column) -> Column:
    """:func:`fold_text` applied to a string column."""
    return _make_fold_udf()(col)
