"""Hourly streaming monitor of API requests and failures per country.

Responses arrive as Parquet files of ``feed_responses`` rows. Counts are kept
per whole UTC hour and country with no watermark, so no response is ever
dropped as late; each micro-batch writes its updated counts, keyed by batch
id, to a changelog whose latest row per key is the current count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargelake.streaming.landing_stream import _changelog_writer, _prepare, read_changelog

RESPONSE_SCHEMA = (
    "response_id bigint, run_id bigint, country_code string, requested_at timestamp, "
    "max_results int, http_status int, error string, body string"
)


def start_feed_monitor(spark: SparkSession, folder: str, changelog: str, checkpoint: str) -> StreamingQuery:
    _prepare(spark)
    responses = spark.readStream.schema(RESPONSE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200)
    counts = responses.groupBy(F.window("requested_at", "1 hour"), "country_code").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(failed).alias("failures")
    )
    return (
        counts.select(F.col("window.start").alias("window_start"), "country_code", "requests", "failures")
        .writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(changelog))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_monitor(spark: SparkSession, changelog: str) -> DataFrame:
    return read_changelog(spark, changelog, ["window_start", "country_code"])
