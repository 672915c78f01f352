"""Text normalisation for name search.

Spark has no Unicode normalisation function, so the NFKD step is a small
vectorised pandas UDF; callers apply it after reducing to distinct names so
that Python only sees each name once.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from pitlane.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

_BLANKS = re.compile(r"\s+")


def fold_text(text: str | None) -> str | None:
    """NFKD, combining marks removed, lower-cased, runs of white space made one blank, trimmed."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    base = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _BLANKS.sub(" ", base.lower()).strip()


@pandas_udf(StringType())
def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")


def fold_name(text: Column) -> Column:
    """Search form of a name; letters without a decomposition (ø, ł) are kept."""
    return _fold_series(text)
