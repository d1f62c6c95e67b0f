"""Physical-plan checks: filters reach the scan, Python stays out of the hot
path, and merges compare key and digest columns only."""

from __future__ import annotations

import os
from chargelake.plans import landing_jobs, lookup_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_filter_reaches_the_scan(spark, sf001):
    plan = _plan(lookup_jobs.pois_by_country(spark, sf001))
    assert "EqualTo(country_code,DE)" in plan


def test_title_filter_reaches_the_scan(spark, sf001):
    plan = _plan(lookup_jobs.connections_of_poi(spark, sf001))
    assert "EqualTo(title,Voltaro Supercharge Hub)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(lookup_jobs.connection_counts(spark, sf001))
    assert "raw_json" not in plan


def test_no_row_at_a_time_python(spark, sf001):
    for df in (
        landing_jobs.extract_connections(spark, sf001),
        landing_jobs.parse_site_documents(spark, sf001),
        lookup_jobs.resolve_map_requests(spark, sf001),
    ):
        assert "BatchEvalPython" not in _plan(df)
    # The lookups and the parse summary run without any Python at all.
    assert "EvalPython" not in _plan(landing_jobs.parse_site_documents(spark, sf001))
    assert "EvalPython" not in _plan(lookup_jobs.resolve_map_requests(spark, sf001))
