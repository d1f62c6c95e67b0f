"""Estimates and samples checked against exact answers computed here."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from chargelake.plans import landing_jobs
from tests import reference_model as RM


@pytest.fixture(scope="module", params=["odd", "sf0.1"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_ingest_counts_totals(spark, base):
    rows = pd.read_parquet(os.path.join(base, "site_documents.parquet"))
    rows["fetched_at"] = rows["fetched_at"].astype("int64")
    lines = RM.distinct_loaded_lines(rows.to_dict("records"))
    got = {
        (int(r.fetched_at.timestamp() * 1e6), r.country): (r.documents, r.valid_documents, r.connection_rows)
        for r in landing_jobs.ingest_counts_by_country(spark, base).collect()
    }
    want = {}
    for line in lines:
        reason, doc = RM.classify(line)
        kept = sum(1 for _i, _c, rr in RM.children(line, doc) if rr is None) if reason is None else 0
        for key in ((line["fetched_at"], line["source_path"].rsplit("/", 1)[-1][5:7]), (line["fetched_at"], None)):
            d, v, c = want.get(key, (0, 0, 0))
            want[key] = (d + 1, v + (reason is None), c + kept)
    assert got == want
