"""Text keys for search: titles compared without case, Unicode form or spacing.

Spark has no Unicode normalisation function, so the key is computed by a
small Arrow-batched helper (``unicodedata`` NFKC, ``str.casefold``); all
grouping on the key happens in Spark.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _key(title):
    if title is None:
        return None
    folded = unicodedata.normalize("NFKC", title).casefold()
    key = " ".join(folded.split())
    return key or None


@pandas_udf(StringType())
def _title_keys(titles: pd.Series) -> pd.Series:
    return titles.map(_key)


def title_key(title: Column) -> Column:
    """NFKC-normalised, case-folded title with trimmed, collapsed white space;
    NULL for NULL titles and titles that are empty afterwards."""
    return _title_keys(title)
