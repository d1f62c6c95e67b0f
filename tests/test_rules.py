"""Rule-by-rule cases on small rows built here, including odd ones.

All documents, sites and responses below are made up for the tests.
"""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from chargelake.functions import canonical as C
from chargelake.functions import jsonvalue as J
from chargelake.operators import documents as D
from chargelake.operators import feed as FD
from chargelake.operators import lookups as L
from chargelake.operators.dedupe import first_per_key
from chargelake.operators.flatten import FlattenCollision, connection_children, flatten
from chargelake.specs import CONNECTIONS, POIS
from tests import reference_model as RM

LINE_SCHEMA = "source_path string, pos int, fetched_at timestamp, body string"


def lines(spark, *docs, path="landing/2026-03-02/n0/pois_DE.json"):
    rows = [(path, i, None, d if (d is None or isinstance(d, str)) else json.dumps(d)) for i, d in enumerate(docs)]
    return D.loaded_lines(spark.createDataFrame(rows, LINE_SCHEMA))


def valid(spark, *docs, **kw):
    return D.classify(lines(spark, *docs, **kw)).where("valid")


def test_site_row_from_a_simple_document(spark):
    doc = {"UUID": "quay-7", "AddressInfo": {"Title": "Ferry quay", "Latitude": 57.7, "Longitude": 11.9, "Country": {"ISOCode": "SE"}}}
    rows = D.site_rows(valid(spark, doc)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.poi_uuid, r.title, r.latitude, r.longitude, r.country_code) == ("quay-7", "Ferry quay", 57.7, 11.9, "SE")
    assert json.loads(r.raw_json)["country_code"] == "DE"


def test_falsy_uuids_are_rejected_and_blank_or_zero_text_kept(spark):
    docs = [{"AddressInfo": {}}, {"UUID": None}, {"UUID": ""}, {"UUID": 0}, {"UUID": False}, {"UUID": []},
            {"UUID": {}}, {"UUID": " "}, {"UUID": "0"}, "[1]", "nope", '{"UUID": NaN}', '{"UUID":"x"} tail', "", None]
    got = {r.pos: r.reason for r in D.with_reason(D.classify(lines(spark, *docs))).collect()}
    assert [got[i] for i in range(len(docs))] == [
        "missing_uuid", "missing_uuid", "missing_uuid", "missing_uuid", "missing_uuid", "missing_uuid",
        "missing_uuid", None, None, "not_object", "malformed", "malformed", "malformed", "malformed", "null_body",
    ]


def test_children_ids_and_numbers(spark):
    doc = {
        "UUID": "poi1",
        "Connections": [
            {"ID": 1, "PowerKW": 22, "Voltage": 230, "Amps": "16"},
            {"ID": 2, "PowerKW": "50.0", "Voltage": "230.0"},
            {"ID": 0, "PowerKW": 7},
            {"ID": "0", "Voltage": 230.5},
            {"PowerKW": 11},
            {"ID": "abc"},
            {"ID": 3, "Voltage": "n/a", "Amps": 3000000000},
            {"ID": 4, "Voltage": -230.5, "PowerKW": True},
            "not an object",
            {"ID": 1.5},
        ],
    }
    v = valid(spark, doc)
    kept = {r.child_pos: (r.connection_id, r.power_kw, r.voltage, r.amperage) for r in D.connection_rows(v).collect()}
    assert kept == {
        0: (1, 22.0, 230, 16),
        1: (2, 50.0, 230, None),
        3: (0, None, 231, None),
        6: (3, None, None, None),
        7: (4, None, -231, None),
    }
    reasons = {r.child_pos: r.reason for r in D.classify_children(v).where("reason is not null").collect()}
    assert reasons == {2: "falsy_id", 4: "falsy_id", 5: "bad_id", 8: "not_object", 9: "bad_id"}
    kinds = {r.child_pos: r.voltage_kind for r in D.coerced_numbers(v).collect()}
    assert kinds == {0: "number", 1: "text", 3: "number", 6: "text", 7: "number"}


def test_missing_and_null_nested_objects_give_nulls(spark):
    docs = [{"UUID": "a", "AddressInfo": None}, {"UUID": "b", "AddressInfo": {"Country": None}},
            {"UUID": "c", "Connections": None}, {"UUID": "d", "Connections": []},
            {"UUID": "e", "Connections": [{"ID": 5, "ConnectionType": None}]}]
    v = valid(spark, *docs)
    sites = {r.poi_uuid: (r.country_code, r.title) for r in D.site_rows(v).collect()}
    assert sites == {k: (None, None) for k in "abcde"}
    conns = D.connection_rows(v).collect()
    assert [(c.poi_uuid, c.connection_id, c.connection_type) for c in conns] == [("e", 5, None)]


def test_digest_ignores_key_order_and_number_spelling(spark):
    a = '{"UUID":"s","AddressInfo":{"Title":"T","Latitude":52.5,"Longitude":13.25},"Connections":[{"ID":1,"PowerKW":22}]}'
    b = '{"Connections":[{"PowerKW":22.0,"ID":1}],"AddressInfo":{"Longitude":13.250,"Latitude":52.50,"Title":"T"},"UUID":"s"}'
    c = a.replace('"PowerKW":22', '"PowerKW":23')
    v = valid(spark, a, b, c)
    sites = {r.pos: r.payload_hash for r in D.with_site_digest(D.site_rows(v)).collect()}
    assert sites[0] == sites[1] != sites[2]
    conns = {r.pos: r.payload_hash for r in D.with_connection_digest(D.connection_rows(v)).collect()}
    assert conns[0] == conns[1] != conns[2]
    want = RM.digest({"country_code": None, "latitude": 52.5, "longitude": 13.25, "poi_uuid": "s", "title": "T",
                      "raw_json": {**json.loads(a), "country_code": "DE"}})
    assert sites[0] == want


def test_canonical_numbers_and_strings(spark):
    values = [0.0, -0.0, 1.0, 1e21, 1e-7, 1.5e-6, 123.456, 5e-324, 2e23, 1e16, -8.25, 0.1 + 0.2]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r.j for r in df.select(C.number_json(F.col("d")).alias("j")).collect()]
    assert got == [C._es_number(v) for v in values] == [RM.es_number(v) for v in values]
    texts = ['{"b":"é\\u001f\\n","a":[1,2.50,1e2]}', '{"k":12345678901234567890}', '{"😀":1,"":2}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.c for r in df.select(C.canonical_json(J.parse_strict(F.col("t"))).alias("c")).collect()]
    assert got == [RM.canonical(json.loads(t)) for t in texts]


def test_first_parent_wins_and_children_of_every_copy_load(spark):
    first = {"UUID": "s", "AddressInfo": {"Title": "first"}, "Connections": [{"ID": 1}]}
    second = {"UUID": "s", "AddressInfo": {"Title": "second"}, "Connections": [{"ID": 2}, {"ID": 1}]}
    v = valid(spark, first, second)
    site = first_per_key(D.site_rows(v), ["poi_uuid"], ["source_path", "pos"]).collect()
    assert [r.title for r in site] == ["first"]
    conns = first_per_key(D.connection_rows(v), ["poi_uuid", "connection_id"], ["source_path", "pos", "child_pos"])
    assert sorted((r.connection_id, r.pos) for r in conns.collect()) == [(1, 0), (2, 1)]


def _table(spark, rows):
    return spark.createDataFrame(rows, POIS.schema)


def test_lookups(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    pois = _table(spark, [
        ("b", "DE", "Hub", 1.0, 2.0, "{}", t0, t0, "h"), ("a", "FR", "Hub", 3.0, 4.0, "{}", t0, t0, "h"),
        ("c", "de", None, None, None, "{}", t0, t0, "h"), ("d", None, "Solo", 0.0, 0.0, "{}", t0, t0, "h"),
    ])
    conns = spark.createDataFrame([(i, "b", i, None, None, None, None, None, t0, t0, None) for i in (1, 2, 3)], CONNECTIONS.schema)
    assert {r.poi_uuid: r.n_connections for r in L.connection_counts(pois, conns).collect()} == {"a": 0, "b": 3, "c": 0, "d": 0}
    assert [r.poi_uuid for r in L.pois_with_connections(pois, conns).collect()] == ["b"]
    assert [r.poi_uuid for r in L.pois_by_country(pois, "DE").collect()] == ["b"]
    assert [r.poi_uuid for r in L.pois_by_country(pois, None).collect()] == ["d"]
    reqs = spark.createDataFrame([("Hub", "de_DE"), (None, "pt_BR.UTF-8"), (None, None), ("Nope", "C")], "title string, locale string")
    assert {r.title: r.poi_uuid for r in L.titles_to_sites(pois, reqs).collect()} == {"Hub": "a"}
    got = {r.locale: (r.locale_country, r.poi_uuid, r.matched) for r in L.default_pois(pois, reqs).collect()}
    assert got == {"de_DE": ("DE", "b", True), "pt_BR.UTF-8": ("BR.UTF-8", "a", False), None: (None, "a", False), "C": ("C", "a", False)}
    nested = {r.poi_uuid: [c.id for c in r.connections] for r in L.poi_with_children(pois, conns).collect()}
    assert nested == {"a": [], "b": [1, 2, 3], "c": [], "d": []}
    pts = {r.poi_uuid: (r.position, r.label) for r in L.map_points(pois).collect()}
    assert pts["c"] == ([None, None], "\nCountry: de") and pts["b"] == ([2.0, 1.0], "Hub\nCountry: DE")


def test_flatten_rules(spark):
    docs = spark.createDataFrame(
        [('{"ID": 1, "AddressInfo": {"Title": "T", "Latitude": 50.5}, "Country": {"ISOCode": "DE"}, "Tags": [1, 2], "E": {}}',),
         ('{"ID": 2, "Connections": [{"ID": 7, "ConnectionType": {"Title": "CCS"}}, {"PowerKW": 3}]}',),
         ('{"ID": 3, "Connections": []}',), ('{"ID": 4}',)],
        "t string",
    ).select(F.monotonically_increasing_id().alias("k"), J.parse_strict(F.col("t")).alias("doc"))
    flat = flatten(docs, "doc", ["k"])
    cols = set(flat.columns)
    assert {"ID", "AddressInfo_Title", "AddressInfo_Latitude", "Country_ISOCode", "Tags"} <= cols
    assert not any(c.startswith("E") for c in cols)
    row = [r for r in flat.collect() if r.ID == 1][0]
    assert (row.Country_ISOCode, row.Tags) == ("DE", "[1,2]")
    children = connection_children(docs.withColumn("source_path", F.lit("p")).withColumn("pos", F.col("k")))
    kids = flatten(children, "child", ["POI_ID", "child_pos"]).collect()
    assert sorted((r.POI_ID, r.child_pos) for r in kids) == [(2, 0), (2, 1)]
    assert {r.ConnectionType_Title for r in kids} == {"CCS", None}
    empty = spark.createDataFrame([("{}",)], "t string").select(J.parse_strict(F.col("t")).alias("doc"))
    assert flatten(empty, "doc", []).columns == []
    clash = spark.createDataFrame([('{"a_b": 1, "a": {"b": 2}}',)], "t string").select(J.parse_strict(F.col("t")).alias("doc"))
    with pytest.raises(FlattenCollision):
        flatten(clash, "doc", [])
    assert set(flatten(clash, "doc", [], on_collision="suffix").columns) == {"a_b", "a_b_2"}


def test_response_statuses_and_codes(spark):
    rows = [(1, "SE", 200, '[{"ID": 31}, {"ID": 32}]'), (2, "IS", 200, "[ ]"), (3, "NO", 429, "slow down"),
            (4, "FI", 200, '[{"ID": 33'), (5, "DK", None, None), (6, "EE", 200, '{"Message": "none"}'), (7, "LV", 200, "null")]
    df = spark.createDataFrame(rows, "response_id long, country_code string, http_status int, body string")
    got = {r.response_id: (r.status, r.n_documents) for r in FD.classify_responses(df).collect()}
    assert got == {1: ("ok", 2), 2: ("empty", 0), 3: ("http_error", None), 4: ("invalid_json", None),
                   5: ("network_error", None), 6: ("not_array", None), 7: ("not_array", None)}
    runs = spark.createDataFrame([(1, ["", "SWE", "7S", " no", "se", "se", None, "QZ"])], "run_id long, requested_codes array<string>")
    iso = spark.createDataFrame([("SE",), ("NO",)], "country_code string")
    got = {r.country_code: r.status for r in FD.validate_codes(FD.worklist(runs, iso), iso).collect()}
    assert got == {"": "bad_length", "SWE": "bad_length", "7S": "unknown", " NO": "bad_length", "SE": "ok", "QZ": "unknown"}


def test_number_helpers_round_trip():
    for x in [1e-7, 123.0, 0.5, 1e21, 2.5e-8, 9.999999999999999e22]:
        assert float(C._es_number(x)) == x
    assert not math.isnan(float(C._es_number(1e300)))


def test_staged_number_formatting_matches(spark):
    import random

    rnd = random.Random(5)
    values = [0.0, -0.0, 1.0, 1e21, 1e-7, 1.5e-6, 123.456, 5e-324, 2e23, 1e16, -8.25, 0.1 + 0.2, None, float("nan")]
    values += [rnd.uniform(-180, 180) for _ in range(200)] + [10 ** rnd.uniform(-12, 25) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r.d_json for r in C.with_number_json(df, ["d"]).collect()]
    want = ["null" if v is None else (None if v != v else C._es_number(v)) for v in values]
    assert got == want
