"""Fetch jobs: work lists, validation, response checks and landing.

``feed_responses`` records what the per-country site API answered to each
request of each fetch run; these jobs decide what a run asks for, classify the
answers and land the documents of successful ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.functions import jsonvalue as J
from chargelake.operators import feed as FD
from chargelake.session import configure, new_run_dir
from chargelake.sources.landing import LandingZone
from chargelake.sources.tables import read_table


def _tables(spark: SparkSession, base: str):
    configure(spark)
    return (
        read_table(spark, base, "fetch_runs"),
        read_table(spark, base, "iso_countries"),
        read_table(spark, base, "feed_responses"),
    )


def country_worklist(spark: SparkSession, base: str) -> DataFrame:
    """Per fetch run, its distinct requested codes upper-cased (NULL list: every ISO code)."""
    runs, iso, _ = _tables(spark, base)
    return FD.worklist(runs, iso)


def validate_country_codes(spark: SparkSession, base: str) -> DataFrame:
    """Each work-list code as ok, bad_length or unknown, before any request."""
    runs, iso, _ = _tables(spark, base)
    return FD.validate_codes(FD.worklist(runs, iso), iso)


def feed_response_status(spark: SparkSession, base: str) -> DataFrame:
    """Each recorded API response classified, with its document count."""
    _, _, responses = _tables(spark, base)
    return FD.classify_responses(responses).select("response_id", "country_code", "status", "n_documents")


def _first_ok_time(responses: DataFrame) -> DataFrame:
    """Per country, when it first had an ok response (landed from then on)."""
    ok = FD.classify_responses(responses).where(F.col("status") == "ok")
    return ok.groupBy("country_code").agg(F.min("requested_at").alias("_landed_at"))


def pending_countries(spark: SparkSession, base: str) -> DataFrame:
    """Per run, the valid countries not landed by an ok response before the run started."""
    runs, iso, responses = _tables(spark, base)
    valid = FD.validate_codes(FD.worklist(runs, iso), iso).where(F.col("status") == "ok")
    with_start = valid.join(runs.select("run_id", "started_at"), "run_id")
    landed = _first_ok_time(responses)
    return (
        with_start.join(landed, "country_code", "left")
        .where(F.col("_landed_at").isNull() | (F.col("_landed_at") >= F.col("started_at")))
        .select("run_id", "country_code")
    )


def fetch_outcomes(runs: DataFrame, iso: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run and requested code: what happened (see fetch_country_feeds)."""
    work = FD.validate_codes(FD.worklist(runs, iso), iso).join(runs.select("run_id", "started_at"), "run_id")
    classified = FD.classify_responses(responses)
    landed = classified.where(F.col("status") == "ok").groupBy("country_code").agg(
        F.min("requested_at").alias("_landed_at")
    )
    own = classified.groupBy("run_id", "country_code").agg(
        F.min(F.struct("requested_at", "response_id", "status", "n_documents")).alias("_r")
    )
    joined = work.join(landed, "country_code", "left").join(own, ["run_id", "country_code"], "left")
    st = F.col("_r.status")
    outcome = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("_landed_at") < F.col("started_at"), F.lit("already_landed"))
        .when(F.col("_r").isNull(), F.lit("no_response"))
        .when(st == "ok", F.lit("landed"))
        .otherwise(st)
    )
    return joined.select(
        "run_id",
        "country_code",
        outcome.alias("outcome"),
        F.col("_r.response_id").cast("bigint").alias("response_id"),
        F.when(outcome.isin("empty", "landed"), F.col("_r.n_documents")).cast("int").alias("n_documents"),
    )


def _documents(classified: DataFrame) -> DataFrame:
    return FD.response_elements(classified).select(
        "country_code", "pos", "response_id", F.to_json("element").alias("document")
    )


def _written(documents: DataFrame, path: str) -> DataFrame:
    """``documents`` written and read back, so that no wave parses the responses again."""
    documents.write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def fetch_country_feeds(spark: SparkSession, base: str) -> DataFrame:
    """The whole fetch job. Documents of landed outcomes are written to a
    landing zone (a folder per country, one document per line); failed and
    empty countries are written with their reason. Where overlapping runs both got
    documents for a country, the earlier answer is landed. Returns the outcomes."""
    runs, iso, responses = _tables(spark, base)
    run = new_run_dir(spark, "fetch")
    outcomes = fetch_outcomes(runs, iso, responses)
    outcomes.write.parquet(f"{run}/outcomes")
    outcomes = spark.read.parquet(f"{run}/outcomes")
    outcomes.where(~F.col("outcome").isin("landed", "already_landed")).write.parquet(f"{run}/not_landed")
    landed = outcomes.where(F.col("outcome") == "landed").select("response_id")
    docs = _written(landing_documents(responses.join(landed, "response_id", "left_semi")), f"{run}/documents")
    countries = [r[0] for r in outcomes.where(F.col("outcome") == "landed").select("country_code").distinct().collect()]
    LandingZone(spark, f"{run}/landing").land(docs, countries)
    return outcomes


def landing_documents(responses: DataFrame) -> DataFrame:
    """Per country, the elements of its earliest ok response."""
    classified = FD.classify_responses(responses)
    first = FD.first_ok_per_country(classified).select("response_id")
    return _documents(classified.join(first, "response_id", "left_semi"))


def _land_all(spark: SparkSession, zone: LandingZone, docs: DataFrame, stop_after_wave: int | None = None) -> None:
    countries = [r[0] for r in docs.select("country_code").distinct().collect()]

    def after(wave: int) -> None:
        if stop_after_wave is not None and wave == stop_after_wave:
            raise _Stop(wave)

    zone.land(docs, countries, wave_size=8, after_wave=after)


class _Stop(Exception):
    pass


def land_feed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Land each country's first non-empty ok response and read it back."""
    _, _, responses = _tables(spark, base)
    run = new_run_dir(spark, "landing")
    zone = LandingZone(spark, f"{run}/landing")
    _land_all(spark, zone, _written(landing_documents(responses), f"{run}/documents"))
    return zone.read()


def resume_fetch_after_stop(spark: SparkSession, base: str, stop_after_wave: int = 0) -> DataFrame:
    """Land with a stop after the first wave, restart on the same landing
    zone, and return the final landing zone."""
    _, _, responses = _tables(spark, base)
    run = new_run_dir(spark, "landing_resumed")
    zone = LandingZone(spark, f"{run}/landing")
    docs = _written(landing_documents(responses), f"{run}/documents")
    try:
        _land_all(spark, zone, docs, stop_after_wave=stop_after_wave)
    except _Stop:
        pass
    _land_all(spark, LandingZone(spark, zone.root), docs)
    return zone.read()


def feed_max_results(spark: SparkSession, base: str) -> DataFrame:
    """Elements of ok responses within each request's max_results cap, with their UUID."""
    _, _, responses = _tables(spark, base)
    elements = FD.response_elements(FD.classify_responses(responses))
    cap = F.col("max_results")
    kept = elements.where(cap.isNull() | (cap <= 0) | (F.col("pos") < cap))
    return kept.select("response_id", "pos", J.as_string(J.field(F.col("element"), "$.UUID")).alias("uuid"))


def safe_json_scan(spark: SparkSession, base: str) -> DataFrame:
    """Each successful response body read as a landed file: its state and document count."""
    _, _, responses = _tables(spark, base)
    files = responses.where(F.col("http_status") == 200)
    return FD.scan_status(files).select("response_id", "status", "n_documents")


def feed_health_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Per requested country: responses per status, documents returned, failure rate."""
    _, _, responses = _tables(spark, base)
    c = FD.classify_responses(responses).select("country_code", "status", "n_documents")
    s = F.col("status")
    return c.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(s == "network_error").alias("network_errors"),
        F.count_if(s == "http_error").alias("http_errors"),
        F.count_if(s == "invalid_json").alias("invalid_json"),
        F.count_if(s == "not_array").alias("not_array"),
        F.count_if(s == "empty").alias("empty"),
        F.count_if(s == "ok").alias("ok"),
        F.coalesce(F.sum(F.when(s == "ok", F.col("n_documents"))), F.lit(0)).cast("bigint").alias("documents"),
        (
            (F.count_if(s == "network_error") + F.count_if(s == "http_error")) / F.count(F.lit(1))
        ).alias("failure_rate"),
    )


def country_feed_source(spark: SparkSession, base: str, partitions: int = 4) -> DataFrame:
    """Read every valid worklist country through the site-API source, here
    answered from the recorded responses, and classify the answers."""
    from chargelake.sources.feed_api import register

    runs, iso, _ = _tables(spark, base)
    register(spark)
    valid = FD.validate_codes(FD.worklist(runs, iso), iso).where(F.col("status") == "ok")
    codes = sorted(r[0] for r in valid.select("country_code").distinct().collect())
    answers = (
        spark.read.format("country_feed")
        .option("countries", ",".join(codes))
        .option("transport", "recorded")
        .option("recorded_path", f"{base.rstrip('/')}/feed_responses.parquet")
        .option("partitions", str(partitions))
        .load()
    )
    classified = FD.classify_responses(answers)
    return classified.select("country_code", "requested_at", "http_status", "status", "n_documents")


# Reference SQL for the work-list jobs, over the tables registered as views
# under their table names.

COUNTRY_WORKLIST_SQL = """
SELECT DISTINCT r.run_id, upper(c.code) AS country_code
FROM fetch_runs r,
     unnest(CASE WHEN r.requested_codes IS NULL
                 THEN (SELECT list(country_code) FROM iso_countries)
                 ELSE r.requested_codes END) AS c(code)
WHERE c.code IS NOT NULL
"""

VALIDATE_COUNTRY_CODES_SQL = """
WITH w AS (""" + COUNTRY_WORKLIST_SQL + """)
SELECT w.run_id, w.country_code,
       CASE WHEN length(w.country_code) <> 2 THEN 'bad_length'
            WHEN w.country_code NOT IN (SELECT country_code FROM iso_countries) THEN 'unknown'
            ELSE 'ok' END AS status
FROM w
"""
