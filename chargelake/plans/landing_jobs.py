"""Jobs over the landing zone: classify, quarantine, extract and report.

The landing zone is the ``site_documents`` table: one row per landed line with
its file path, position, snapshot (``fetched_at``) and arrival time. Loaded
lines are those of per-country files ``pois_XX.json``; consolidated copies are
never input. Lines landed twice are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.functions import canonical as C
from chargelake.functions import jsonvalue as J
from chargelake.operators import documents as D
from chargelake.operators.dedupe import first_per_key
from chargelake.operators.inventory import schema_inventory
from chargelake.session import new_run_dir
from chargelake.sources.array_files import scan_array_files
from chargelake.sources.tables import read_table

LATE_AFTER = "7 days"


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return D.distinct_lines(D.spread_lines(D.loaded_lines(read_table(spark, base, "site_documents"))))


def _valid(spark: SparkSession, base: str) -> DataFrame:
    return D.classify(_lines(spark, base)).where(F.col("valid"))


def parse_site_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct loaded line with its parse status, UUID, numeric ID and child count."""
    return D.parse_summary(D.classify(_lines(spark, base)))


def rejected_site_documents(spark: SparkSession, base: str) -> DataFrame:
    """Rejected lines with their reason; the whole lines are written to a
    quarantine table, which is what the result reads."""
    rejected = D.with_reason(D.classify(_lines(spark, base))).where(F.col("reason").isNotNull())
    path = new_run_dir(spark, "quarantine_lines")
    rejected.select("source_path", "pos", "fetched_at", "landed_at", "body", "reason").write.parquet(path)
    return spark.read.parquet(path).select("source_path", "pos", "fetched_at", "reason")


def extract_pois(spark: SparkSession, base: str) -> DataFrame:
    """Typed site rows of valid documents, before deduplication."""
    return D.site_rows(_valid(spark, base))


def extract_connections(spark: SparkSession, base: str) -> DataFrame:
    """Typed connection rows of kept children of valid documents, before deduplication."""
    return D.connection_rows(_valid(spark, base)).drop("fetched_at")


def rejected_connections(spark: SparkSession, base: str) -> DataFrame:
    """Rejected children with their reason, written whole to a quarantine table."""
    rejected = D.classify_children(_valid(spark, base)).where(F.col("reason").isNotNull())
    path = new_run_dir(spark, "quarantine_children")
    rejected.select(
        "source_path", "pos", "child_pos", "poi_uuid", "reason", F.to_json("child").alias("child_json")
    ).write.parquet(path)
    return spark.read.parquet(path).select("source_path", "pos", "child_pos", "poi_uuid", "reason")


def coerce_connection_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Typed voltage, amperage and power of every kept child, with the raw voltage kind."""
    return D.coerced_numbers(_valid(spark, base))


def overflow_fields_json(spark: SparkSession, base: str) -> DataFrame:
    """The unmapped top-level fields of each valid document, packed into one JSON object."""
    return D.overflow_fields(_valid(spark, base))


def site_payload_hashes(spark: SparkSession, base: str) -> DataFrame:
    """Content digest of each extracted site row."""
    return D.with_site_digest(D.site_rows(_valid(spark, base))).select(
        "source_path", "pos", "poi_uuid", "payload_hash"
    )


def _object_lines(lines: DataFrame) -> DataFrame:
    return D.classify(lines).where(F.col("status") == "ok")


def tag_source_country(spark: SparkSession, base: str) -> DataFrame:
    """The file country of each object line next to the country its address claims."""
    return D.tag_source_country(_object_lines(_lines(spark, base)))


def consolidate_landing_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Bag union of every loaded line, tagged with its file country.

    The tagged documents are written, one per line, to a single consolidated
    copy outside the landing folder (overwritten on each run), and lines that
    are not JSON objects are written to a report with file and position.
    """
    lines = D.spread_lines(D.loaded_lines(read_table(spark, base, "site_documents")))
    classified = D.classify(lines)
    run = new_run_dir(spark, "consolidated")
    classified.where(F.col("status") != "ok").select(
        "source_path", "pos", "fetched_at", "status"
    ).write.parquet(f"{run}/unreadable_lines")
    tagged = J.compute_once(
        classified.where(F.col("status") == "ok"),
        _tagged=J.with_top_level_field(F.col("doc"), "country_code", F.col("country_tag")),
    ).select(
        "source_path",
        "fetched_at",
        "pos",
        "country_tag",
        F.to_json("_tagged").alias("document"),
    )
    tagged.write.mode("overwrite").parquet(f"{run}/consolidated_table")
    out = spark.read.parquet(f"{run}/consolidated_table")
    out.select("document").write.mode("overwrite").text(f"{run}/pois_all.json")
    return out


def first_document_per_site(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot and UUID, the first valid line in ingest order and the number of lines."""
    rows = D.site_rows(_valid(spark, base), raw_json=False).select(
        "fetched_at", "poi_uuid", "source_path", "pos"
    )
    return first_per_key(rows, ["fetched_at", "poi_uuid"], ["source_path", "pos"], count_as="n_copies")


def duplicate_uuid_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """UUIDs carried by several lines of one snapshot, with the number of
    distinct contents (ignoring the file tag, key order and number spelling)."""
    valid = _valid(spark, base)
    keyed = valid.select(
        "fetched_at",
        "source_path",
        "pos",
        J.key_text(J.field(F.col("doc"), "$.UUID")).alias("poi_uuid"),
        D.document_without_tag(F.col("doc")).alias("_content"),
    )
    digested = C.with_canonical_json(keyed, F.col("_content"), "_canon").select(
        "fetched_at", "source_path", "pos", "poi_uuid", C.sha256_hex(F.col("_canon")).alias("_digest")
    )
    grouped = digested.groupBy("fetched_at", "poi_uuid").agg(
        F.count(F.lit(1)).cast("int").alias("n_documents"),
        F.count_distinct("_digest").cast("int").alias("n_contents"),
        F.min(F.struct("source_path", "pos")).alias("_winner"),
    )
    return grouped.where(F.col("n_documents") >= 2).select(
        "fetched_at",
        "poi_uuid",
        "n_documents",
        "n_contents",
        F.col("_winner.source_path").alias("winner_path"),
        F.col("_winner.pos").alias("winner_pos"),
    )


def cross_country_listings(spark: SparkSession, base: str) -> DataFrame:
    """Valid documents whose address country is missing or differs from their file's."""
    valid = _valid(spark, base)
    rows = valid.select(
        "source_path",
        "pos",
        J.key_text(J.field(F.col("doc"), "$.UUID")).alias("poi_uuid"),
        F.col("country_tag").alias("file_country"),
        J.as_string(J.field(F.col("doc"), "$.AddressInfo.Country.ISOCode")).alias("address_country"),
    )
    return rows.where(
        F.col("address_country").isNull() | (F.col("address_country") != F.col("file_country"))
    )


def ingest_counts_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot and file country, plus a per-snapshot total row with a
    NULL country: distinct lines, valid documents, site and connection rows."""
    classified = D.classify(_lines(spark, base))
    per_line = classified.select(
        "fetched_at",
        F.col("country_tag").alias("country"),
        F.col("valid").cast("int").alias("_valid"),
        F.when(F.col("valid"), D.kept_children_count(F.col("doc"))).otherwise(0).alias("_conns"),
    )
    agg = [
        F.count(F.lit(1)).alias("documents"),
        F.sum("_valid").cast("bigint").alias("valid_documents"),
        F.sum("_valid").cast("bigint").alias("site_rows"),
        F.sum("_conns").cast("bigint").alias("connection_rows"),
    ]
    return per_line.rollup("fetched_at", "country").agg(*agg).where(F.col("fetched_at").isNotNull())


def late_landing_report(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot and file country (``all`` for consolidated files): lines,
    lines landed a week or more after their fetch, and the worst delay."""
    columns = ["source_path", "pos", "fetched_at", "landed_at"]
    docs = D.distinct_lines(read_table(spark, base, "site_documents").select(*columns))
    name = D.file_name(F.col("source_path"))
    delay_us = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    rows = docs.select(
        "fetched_at",
        F.regexp_extract(name, r"^pois_(.*)\.json$", 1).alias("country"),
        (F.col("landed_at") >= F.col("fetched_at") + F.expr(f"INTERVAL {LATE_AFTER}")).alias("_late"),
        F.floor(delay_us / F.lit(1_000_000)).alias("_delay"),
    )
    return rows.groupBy("fetched_at", "country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_late").alias("late_lines"),
        F.max("_delay").cast("bigint").alias("max_delay_seconds"),
    )


def feed_schema_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Every field path and JSON type in the landed documents, how many hold it, and
    the first and last snapshot that does."""
    return schema_inventory(_object_lines(_lines(spark, base)).select("fetched_at", "body"))


def scan_landed_files(spark: SparkSession, folder: str, expected: DataFrame, pattern: str) -> DataFrame:
    """The state of every expected or found array file in ``folder``; the documents
    of readable files are written to a table."""
    report, documents = scan_array_files(spark, folder, expected, pattern)
    documents = documents.select("file_name", "pos", F.to_json("doc").alias("document"))
    documents.write.parquet(f"{new_run_dir(spark, 'scanned_files')}/documents")
    return report


def flatten_pois(spark: SparkSession, base: str, on_collision: str = "raise") -> DataFrame:
    """Every object line flattened to one column per leaf path of the batch."""
    from chargelake.operators.flatten import flatten

    docs = _object_lines(_lines(spark, base)).select("source_path", "pos", "doc")
    return flatten(docs, "doc", ["source_path", "pos"], on_collision=on_collision)


def flatten_connections(spark: SparkSession, base: str, on_collision: str = "raise") -> DataFrame:
    """Every object child of Connections flattened, with the parent's numeric
    ID as POI_ID."""
    from chargelake.operators.flatten import connection_children, flatten

    children = connection_children(_object_lines(_lines(spark, base)))
    return flatten(children, "child", ["source_path", "pos", "child_pos", "POI_ID"], on_collision=on_collision)


# Reference SQL for the lateness report, over site_documents registered as a
# view under its table name.
LATE_LANDING_REPORT_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (source_path, pos) source_path, pos, fetched_at, landed_at FROM site_documents)
SELECT fetched_at, regexp_extract(regexp_extract(source_path, '([^/]*)$', 1), '^pois_(.*)\\.json$', 1) AS country,
       COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE landed_at >= fetched_at + INTERVAL 7 DAY) AS late_lines,
       MAX(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000)) AS max_delay_seconds
FROM lines GROUP BY 1, 2
"""
