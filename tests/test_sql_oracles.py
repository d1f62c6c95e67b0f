"""Jobs compared with their reference SQL run by an embedded SQL engine
(DuckDB) over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from chargelake.plans import fetch_jobs, landing_jobs, lookup_jobs

CASES = [
    (lookup_jobs.pois_by_country, lookup_jobs.POIS_BY_COUNTRY_SQL),
    (lookup_jobs.pois_view, lookup_jobs.POIS_VIEW_SQL),
    (lookup_jobs.connections_view, lookup_jobs.CONNECTIONS_VIEW_SQL),
    (lookup_jobs.poi_titles, lookup_jobs.POI_TITLES_SQL),
    (lookup_jobs.poi_detail, lookup_jobs.POI_DETAIL_SQL),
    (lookup_jobs.pois_with_connections, lookup_jobs.POIS_WITH_CONNECTIONS_SQL),
    (lookup_jobs.connections_of_poi, lookup_jobs.CONNECTIONS_OF_POI_SQL),
    (lookup_jobs.connection_counts, lookup_jobs.CONNECTION_COUNTS_SQL),
    (lookup_jobs.connections_with_site, lookup_jobs.CONNECTIONS_WITH_SITE_SQL),
    (lookup_jobs.poi_by_title, lookup_jobs.POI_BY_TITLE_SQL),
    (lookup_jobs.default_poi_by_locale, lookup_jobs.DEFAULT_POI_BY_LOCALE_SQL),
    (lookup_jobs.resolve_map_requests, lookup_jobs.RESOLVE_MAP_REQUESTS_SQL),
    (lookup_jobs.country_charging_summary, lookup_jobs.COUNTRY_CHARGING_SUMMARY_SQL),
    (lookup_jobs.power_by_connection_type, lookup_jobs.POWER_BY_CONNECTION_TYPE_SQL),
    (lookup_jobs.grid_cell_density, lookup_jobs.GRID_CELL_DENSITY_SQL),
    (fetch_jobs.country_worklist, fetch_jobs.COUNTRY_WORKLIST_SQL),
    (fetch_jobs.validate_country_codes, fetch_jobs.VALIDATE_COUNTRY_CODES_SQL),
    (landing_jobs.late_landing_report, landing_jobs.LATE_LANDING_REPORT_SQL),
]

TABLES = ["stored_pois", "stored_connections", "map_requests", "fetch_runs", "iso_countries", "site_documents"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp(), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, base, duck, job, sql):
    df = job(spark, base)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = duck.execute(sql)
    names = [d[0] for d in res.description]
    assert names == df.columns
    want = Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert got == want
