"""Long responses, the site API over HTTP, field inventory, rebuilds and database
statements. All documents, answers and keys are made up for the tests."""

from __future__ import annotations

import io
import json
import urllib.error
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chargelake.functions import jsonvalue as J
from chargelake.operators import feed as FD
from chargelake.operators.inventory import document_paths, schema_inventory
from chargelake.plans.rebuild_jobs import rebuild
from chargelake.sources import feed_api
from chargelake.specs import POIS

BODIES = [
    ('[{"ID": 1}, {"ID": 9007199254740993}]', "ok", 2),
    (' \n[1, "a", null, [2], {}] \t', "ok", 5),
    ('[{"ID": 1}] tail', "invalid_json", None),
    ('[{"ID": 1}],[2]', "invalid_json", None),
    ('[{"ID": 1}, {"ID": NaN}]', "invalid_json", None),
    ("[{'ID': 1}]", "invalid_json", None),
    ('[{"ID": 1}, {"ID"', "invalid_json", None),
    ("[                        ]", "empty", 0),
    ('{"ID": 1, "Title": "one object"}', "not_array", None),
    ('{"ID": 1, "Title": NaN, "Town": "x"}', "invalid_json", None),
]


@pytest.mark.parametrize("one_variant", [J.ONE_VARIANT, 8])
def test_arrays_read_whole_or_by_member(spark, monkeypatch, one_variant):
    monkeypatch.setattr(J, "ONE_VARIANT", one_variant)
    rows = spark.createDataFrame([(i, "SE", None, 200, body) for i, (body, _, _) in enumerate(BODIES)], "response_id long, country_code string, max_results int, http_status int, body string")
    classified = FD.classify_responses(rows)
    assert [(r.status, r.n_documents) for r in classified.orderBy("response_id").collect()] == [b[1:] for b in BODIES]
    elements = FD.response_elements(classified).select("response_id", "pos", F.to_json("element").alias("text"))
    found = {(r.response_id, r.pos): json.loads(r.text) for r in elements.collect()}
    assert found == {(i, pos): value for i in (0, 1) for pos, value in enumerate(json.loads(BODIES[i][0]))}


class _Answer(io.BytesIO):
    status = 200


def test_api_requests_over_http(monkeypatch):
    asked = []

    def answer(url, timeout):
        asked.append((url, timeout))
        if "countrycode=NO" in url:
            raise urllib.error.HTTPError(url, 503, "busy", {}, io.BytesIO(b"later"))
        if "countrycode=FI" in url:
            raise OSError(f"no route to {url}")
        return _Answer('[{"ID": 4, "Town": "Växjö"}]'.encode())

    monkeypatch.setattr(feed_api.urllib.request, "urlopen", answer)
    options = {"countries": "SE,NO,FI", "url": "https://sites.example/v1", "api_key": "made-up-key", "max_results": "7", "timeout": "3", "pause": "0"}
    reader = feed_api.CountryFeedDataSource(options).reader(None)
    (partition,) = reader.partitions()
    rows = {code: (status, body, error) for code, _, status, body, error in reader.read(partition)}
    assert rows["SE"] == (200, '[{"ID": 4, "Town": "Växjö"}]', None)
    assert rows["NO"] == (503, "later", None)
    assert rows["FI"][:2] == (None, None) and "no route" in rows["FI"][2] and "made-up-key" not in rows["FI"][2]
    assert all("maxresults=7" in url and "key=made-up-key" in url and timeout == 3 for url, timeout in asked)


def test_inventory_of_fields(spark):
    assert document_paths('{"a\'b": [1, 2.5, {"\\u0001": true}], "n": null, "n": "last"}') == {
        ("$", "object"), ("$['a\\'b']", "array"), ("$['a\\'b'][*]", "number"), ("$['a\\'b'][*]", "object"),
        ("$['a\\'b'][*]['\\u0001']", "boolean"), ("$['n']", "string"),
    }
    first, second = datetime(2026, 3, 2, 2), datetime(2026, 3, 9, 2)
    rows = [(first, '{"C": [{"P": 1}, {"P": 2}]}'), (second, '{"C": [{"P": "3"}]}'), (second, '{"C": [{"P": 4}]}')]
    found = schema_inventory(spark.createDataFrame(rows, "fetched_at timestamp, body string").repartition(3))
    counts = {(r.path, r.json_type): (r.n_documents, r.first_seen, r.last_seen) for r in found.collect()}
    assert counts == {
        ("$", "object"): (3, first, second), ("$['C']", "array"): (3, first, second), ("$['C'][*]", "object"): (3, first, second),
        ("$['C'][*]['P']", "number"): (2, first, second), ("$['C'][*]['P']", "string"): (1, second, second),
    }


def test_rebuild_from_stored_documents(spark):
    plain = {"UUID": "other", "AddressInfo": {"Title": "Quay", "Latitude": "57.1", "Country": {"ISOCode": "SE"}},
             "Connections": [{"ID": 3, "PowerKW": 50}, {"ID": 3, "PowerKW": 11}, {"ID": 0}, {"ID": "8", "Voltage": 400.5}]}
    turned = json.dumps(dict(reversed(plain.items())))
    texts = {"a": json.dumps(plain), "b": json.dumps(turned), "c": None, "d": '{"UUID": "d"', "e": '{"N": NaN}', "f": "[1]", "g": json.dumps(json.dumps(turned))}
    at = datetime(2026, 1, 1)
    stored = spark.createDataFrame([(key, "XX", "damaged", 0.0, 0.0, text, at, at, None) for key, text in texts.items()], POIS.schema)
    sites, connections, unreadable = rebuild(stored)
    rows = {r.poi_uuid: r for r in sites.collect()}
    assert {k: (r.country_code, r.title, r.latitude, r.created_at) for k, r in rows.items()} == {k: ("SE", "Quay", 57.1, at) for k in "ab"}
    assert json.loads(rows["a"].raw_json) == json.loads(rows["b"].raw_json) == plain
    found = {(r.poi_uuid, r.connection_id, r.power_kw, r.voltage) for r in connections.collect()}
    assert found == {(k, *rest) for k in "ab" for rest in ((3, 50.0, None), (8, None, 401))}
    assert {r.poi_uuid for r in unreadable.collect()} == set("cdefg")
