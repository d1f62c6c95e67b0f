"""The per-country site API as a Spark data source (Python DataSource API).

``spark.read.format("country_feed")`` issues one GET per country, spread over
input partitions, and returns one row per request:
``country_code, requested_at, http_status, body, error``. Classification of
the answers is left to :func:`chargelake.operators.feed.classify_responses`,
and the rows should be persisted before they are used twice, since Spark may
rerun a task.

Options:

* ``countries`` - comma-separated ISO codes (required);
* ``url`` - API endpoint; ``api_key`` - sent as the ``key`` parameter and
  never written to rows or error text;
* ``max_results`` - cap sent to the server (0 or absent: none);
* ``timeout`` - seconds per request (default 30); ``pause`` - seconds to wait
  after each successful request (default 1); ``partitions`` - how many
  requests may run at once (default 1, the API's rate limit);
* ``transport`` - ``http`` (default) or ``recorded``, which answers from a
  Parquet table of recorded responses named by ``recorded_path`` (the first
  recorded answer per country), for offline runs and tests.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

SCHEMA = StructType(
    [
        StructField("country_code", StringType()),
        StructField("requested_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
    ]
)

ARROW_TYPES = (pa.string(), pa.timestamp("us", "UTC"), pa.int32(), pa.string(), pa.string())


def _nulls_last(value) -> tuple:
    return value is None, value


def _answer(*values) -> pa.RecordBatch:
    """One answer as a batch of its own, so that Spark takes it before the next is read."""
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, ARROW_TYPES)], names=SCHEMA.names)


class _Countries(InputPartition):
    def __init__(self, codes: list[str]):
        super().__init__(codes)
        self.codes = codes


def _http_get(url: str, params: dict, timeout: float, secret: str | None):
    query = urllib.parse.urlencode(params)
    try:
        with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", "replace"), None
    except Exception as exc:
        text = f"{type(exc).__name__}: {exc}"
        if secret:
            text = text.replace(secret, "***")
        return None, None, text


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.codes = [c for c in options.get("countries", "").split(",") if c]
        self.parallel = max(1, int(options.get("partitions", "1")))

    def partitions(self):
        groups = [self.codes[i :: self.parallel] for i in range(self.parallel)]
        return [_Countries(g) for g in groups if g]

    def _recorded(self, codes: list[str]) -> Iterator[tuple]:
        """The first recorded answer of each country, read a few rows at a time."""
        import pyarrow.dataset as ds

        table = ds.dataset(self.options["recorded_path"], format="parquet")
        # Without these the scan holds whole files of answers ahead of the reader.
        stream = ds.ParquetFragmentScanOptions(use_buffered_stream=True, pre_buffer=False)
        limits = {"batch_readahead": 0, "fragment_readahead": 1, "use_threads": False, "fragment_scan_options": stream}
        wanted, first = ds.field("country_code").isin(codes), {}
        for batch in table.to_batches(columns=["country_code", "requested_at", "response_id"], filter=wanted, **limits):
            for row in batch.to_pylist():
                key = _nulls_last(row["requested_at"]), _nulls_last(row["response_id"])
                if row["country_code"] not in first or key < first[row["country_code"]][0]:
                    first[row["country_code"]] = key, row
        pending = {tuple(row.values()) for _, row in first.values()}
        columns = ["country_code", "requested_at", "response_id", "http_status", "body", "error"]
        for batch in table.to_batches(columns=columns, filter=wanted, batch_size=16, **limits):
            keys = zip(*(batch.column(c).to_pylist() for c in columns[:3]))
            for n, key in enumerate(keys):
                if key in pending:
                    pending.remove(key)
                    row = batch.slice(n, 1).to_pylist()[0]
                    yield from [tuple(row[c] for c in SCHEMA.names)] * codes.count(row["country_code"])
        for code in codes:
            if code not in first:
                yield code, dt.datetime.now(dt.timezone.utc), None, None, "no recorded response"

    def _requested(self, codes: list[str], timeout: float, cap: int, secret: str | None) -> Iterator[tuple]:
        for code in codes:
            now = dt.datetime.now(dt.timezone.utc)
            params = {"countrycode": code, "output": "json", "compact": "false", "verbose": "false"}
            if secret:
                params["key"] = secret
            if cap > 0:
                params["maxresults"] = str(cap)
            yield (code, now, *_http_get(self.options["url"], params, timeout, secret))

    def read(self, partition: _Countries):
        transport = self.options.get("transport", "http")
        pause = float(self.options.get("pause", "1" if transport == "http" else "0"))
        timeout = float(self.options.get("timeout", "30"))
        cap = int(self.options.get("max_results", "0") or 0)
        secret = self.options.get("api_key")
        recorded = transport == "recorded"
        for answer in self._recorded(partition.codes) if recorded else self._requested(partition.codes, timeout, cap, secret):
            yield _answer(*answer) if recorded else answer
            if answer[2] == 200 and pause > 0:
                time.sleep(pause * self.parallel)


class CountryFeedDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "country_feed"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return _Reader(dict(self.options))


def register(spark) -> None:
    spark.dataSource.register(CountryFeedDataSource)
