"""Country work lists and the per-country API responses.

The ISO country table is fixed (249 codes), which is the proven size bound
that lets it be broadcast or folded into a scalar array. Responses are
classified with the strict JSON parser; array bodies are counted and exploded
with their 0-based positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.functions import jsonvalue as J


def worklist(runs: DataFrame, iso: DataFrame) -> DataFrame:
    """Per run, its distinct requested codes upper-cased (no trimming). A NULL
    list means every ISO code, an empty list none; NULL elements are dropped."""
    every = iso.select(F.collect_list("country_code")).scalar()
    codes = F.explode(F.coalesce(F.col("requested_codes"), every)).alias("code")
    return (
        runs.select("run_id", codes)
        .where(F.col("code").isNotNull())
        .select("run_id", F.upper("code").alias("country_code"))
        .distinct()
    )


def validate_codes(work: DataFrame, iso: DataFrame) -> DataFrame:
    """Add ``status``: bad_length (not two characters), unknown (not an ISO
    code, exact match) or ok."""
    known = F.broadcast(iso.select(F.col("country_code").alias("_iso")).distinct())
    joined = work.join(known, work.country_code == known._iso, "left")
    status = (
        F.when(F.length("country_code") != 2, F.lit("bad_length"))
        .when(F.col("_iso").isNull(), F.lit("unknown"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(*work.columns, status.alias("status"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``status`` (network_error, http_error, invalid_json, not_array,
    empty, ok), ``n_documents`` (array length for empty and ok) and the
    ``elements`` of the array (VARIANTs)."""
    parsed = J.with_json_elements(responses, "body")
    n = F.size("elements")
    status = (
        F.when(F.col("http_status").isNull(), F.lit("network_error"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("json_state") == "malformed", F.lit("invalid_json"))
        .when(F.col("elements").isNull(), F.lit("not_array"))
        .when(n == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return parsed.withColumn("status", status).withColumn(
        "n_documents", F.when(F.col("status").isin("empty", "ok"), n).cast("int")
    )


def scan_status(files: DataFrame) -> DataFrame:
    """For landed files given as text: missing, malformed, empty (a falsy
    value), not_array or ok, with the document count (0 when empty)."""
    parsed = J.with_json_elements(files, "body")
    status = (
        F.when(F.col("body").isNull(), F.lit("missing"))
        .when(F.col("json_state") == "malformed", F.lit("malformed"))
        .when(F.col("json_state") == "falsy", F.lit("empty"))
        .when(F.col("elements").isNull(), F.lit("not_array"))
        .otherwise(F.lit("ok"))
    )
    n = F.when(status == "ok", F.size("elements")).when(status == "empty", F.lit(0))
    return parsed.select("*", status.alias("status"), n.cast("int").alias("n_documents"))


def first_ok_per_country(classified: DataFrame) -> DataFrame:
    """Per country the earliest ok response (by requested_at, then id)."""
    ok = classified.where(F.col("status") == "ok")
    first = ok.groupBy("country_code").agg(
        F.min(F.struct("requested_at", "response_id")).alias("_first")
    )
    return first.select(
        "country_code",
        F.col("_first.requested_at").alias("requested_at"),
        F.col("_first.response_id").alias("response_id"),
    )


def response_elements(classified: DataFrame) -> DataFrame:
    """One row per element of ok response arrays, with its 0-based ``pos``."""
    return classified.where(F.col("status") == "ok").select(
        "response_id",
        "country_code",
        "max_results",
        F.posexplode("elements").alias("pos", "element"),
    ).withColumn("pos", F.col("pos").cast("int"))
