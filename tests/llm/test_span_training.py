"""What the trees for personal data are fitted on; the texts are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chargelake.llm import personal_data


class _Seen(Exception):
    pass


def test_trees_are_fitted_on_every_document(spark, monkeypatch):
    def count(rows, name):
        raise _Seen(rows.count())

    monkeypatch.setattr(personal_data, "stored", count)
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("Call +1 201 555 0123").alias("text"))
    with pytest.raises(_Seen) as seen:
        personal_data.train(docs)
    assert seen.value.args[0] == 20_000 + len(personal_data.EXAMPLES)
