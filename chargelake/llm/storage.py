"""Written intermediate tables, so that later steps don't repeat earlier ones."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from chargelake.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Work lost with an executor is then redone from the written table only.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def portions(rows: DataFrame, size: int) -> Iterator[list[Row]]:
    """Distinct ``rows`` in lists of about ``size``, small enough to send to every task."""
    parts = -(-rows.count() // size)
    for part in range(parts):
        yield rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(parts)) == part).collect()
