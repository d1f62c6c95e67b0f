"""Neighbour search against brute force, and WARC files read back.

The vectors and pages are made up for the tests.
"""

from __future__ import annotations

import gzip
import json
import re
import time
from pathlib import Path

import numpy as np

from chargelake.llm import neighbours, warc


def test_recall_and_ties(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 24))
    points[1500:1600] = points[7]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    rows += [(5000, None, ""), (5001, [0.0] * 24, ""), (5002, [float("nan")] * 24, ""), (5003, [1.0, None] * 12, ""), (5004, [1.0], ""), (None, [1.0] * 24, ""), (3, points[3].tolist(), "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").coalesce(1)
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0 or vec_id = 7"), k=10)
    got: dict[int, list] = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    right = 0
    for query in [*range(0, 3000, 100), 7]:
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        best = np.lexsort((np.arange(3000), far))[:10].tolist()
        right += len({v for v, _ in got[query]} & set(best))
        assert all(abs(far[v] - s) < 1e-12 for v, s in got[query])
    assert right >= 0.9 * 310
    assert [v for v, _ in got[7]] == list(range(1500, 1510))
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_rows_that_occur_many_times(spark):
    points = [(i, [float(i), 1.0]) for i in range(1, 40)]
    moved = [(2, [2.0 + n / 100, 1.0]) for n in range(30)]
    table = spark.createDataFrame(points * 30 + moved, "vec_id long, embedding array<double>").coalesce(1)
    found = neighbours.nearest(table, table.where("vec_id = 1"), k=10).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, i - 1.0) for i in range(2, 12)]


def test_vectors_of_other_lengths(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 40)] + [(50, [1.0, 1.0, 1.0]), (51, [1.0, 1.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = neighbours.nearest(table, table.where("vec_id in (1, 50)"), k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(1, 2, 1.0), (1, 3, 2.0), (1, 4, 3.0), (50, 51, 2.0)]


def test_records_survive_a_file(spark, tmp_path):
    page = '<title>A &amp; B</title><script>no</script><p>Hi<br>there &eacute;</p><!-- x --><a href="/x?a=1&amp;b=2">go</a>'
    pages = spark.createDataFrame([(1, "http://h.example/p", page), (2, None, None), (None, "", "<a href='http://[bad'>")], "page_id long, url string, html string")
    records = warc.derived_records(warc.responses(pages))
    rows = {(r.page_id, r.record_type): r for r in records.collect()}
    text, meta = rows[1, "conversion"], rows[1, "metadata"]
    assert text.block == "A & B\nHi\nthere é\ngo" and rows[2, "conversion"].block == ""
    facts = json.loads(meta.block)
    assert facts["links"] == ["http://h.example/x?a=1&b=2"] and facts["title"] == "A & B"
    assert text.refers_to == meta.refers_to == facts["warc"]["WARC-Record-ID"] and text.source_digest == warc.digest(page.encode())
    warc.write_records(records, str(tmp_path / "out"))
    data, found = b"".join(gzip.open(f).read() for f in sorted(Path(tmp_path / "out").glob("*.gz"))), 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert warc.digest(rest[:size]) in head.decode() and rest[size : size + 4] == b"\r\n\r\n"
        data, found = rest[size + 4 :], found + 1
    assert found == 6


def test_links_that_count():
    page = "<!-- <a href='/no'> --><script>'<a href=/no>'</script><BASE href='/sub/'><a class=x href=one>1</a><a name=y>2</a><A HREF=\"/two\">3</A><a href=one>"
    assert warc.page_links(page, "http://h.example/p") == ["http://h.example/sub/one", "http://h.example/two"]
    assert warc.page_links("", "http://h.example/p") == [] and warc.page_title("<title>open") is None


def test_broken_pages_take_no_longer():
    for part in ("<a ", "<title ", "<a href ", "< ", "<!-- ", "<script ", "</title "):
        for end in ("", ">"):
            page = part * 100_000 + end
            start = time.monotonic()
            assert warc.page_links(page, "") == [] and warc.page_title(page) is None
            warc.page_text(page)
            assert time.monotonic() - start < 10


def test_odd_pages(spark):
    pages = [(1, "http://h.example/\r\nX: y", "<p>A"), (1, "http://h.example/\r\nX: y", "<p>A"), (2, "", "")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, record_id string")
    records = warc.derived_records(warc.responses(table))
    assert sorted((r.page_id, r.record_type, r.block) for r in records.collect() if r.record_type == "conversion") == [(1, "conversion", "A")] * 2 + [(2, "conversion", "")]
    assert warc.derived_records(warc.responses(table.limit(0))).count() == 0
