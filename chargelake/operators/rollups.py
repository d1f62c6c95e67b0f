"""Per-site and per-country connection rollups over landed document lines.

Inputs are line frames ``(source_path, pos, fetched_at, body, country_tag)``
with one row per line. Sites are first per UUID in ingest order and
connections first per ``(poi_uuid, connection_id)``; both are grouped
aggregations with map-side partial aggregation, so hot keys stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.functions import jsonvalue as J
from chargelake.operators import documents as D
from chargelake.operators.dedupe import first_per_key


def deduplicated_sites(valid: DataFrame) -> DataFrame:
    """First site row per UUID in ingest order."""
    rows = D.site_rows(valid, raw_json=False)
    return first_per_key(rows, ["poi_uuid"], ["source_path", "pos"])


def deduplicated_connections(valid: DataFrame) -> DataFrame:
    """First connection row per ``(poi_uuid, connection_id)`` in ingest order,
    children of every copy of a site included."""
    rows = D.connection_rows(valid, raw_json=False).select(
        "poi_uuid", "connection_id", "source_path", "pos", "child_pos", "power_kw"
    )
    return first_per_key(rows, ["poi_uuid", "connection_id"], ["source_path", "pos", "child_pos"])


def _site_children(lines: DataFrame) -> DataFrame:
    """Per site: its first document's address country and its kept
    connections (first child per connection ID), from one pass over the lines.

    Each valid document becomes one row per child (one row with a NULL child
    when it has none); children that are not kept carry a NULL connection ID,
    so every document still carries its country. Two chained aggregations
    then deduplicate: first per ``(poi_uuid, connection_id)``, then per
    ``poi_uuid``.
    """
    valid = D.classify(lines).where(F.col("valid"))
    doc = F.col("doc")
    per_child = valid.select(
        J.key_text(J.field(doc, "$.UUID")).alias("poi_uuid"),
        F.struct(
            "source_path",
            "pos",
            J.as_string(J.field(doc, "$.AddressInfo.Country.ISOCode")).alias("country"),
        ).alias("_doc"),
        F.posexplode_outer(J.as_array(J.field(doc, "$.Connections"))).alias("child_pos", "child"),
    )
    child = F.col("child")
    id_v = J.field(child, "$.ID")
    kept = (J.kind(child) == "object") & J.truthy(id_v) & J.integer_id(id_v).isNotNull()
    per_doc = per_child.select(
        "poi_uuid",
        "_doc",
        F.struct(
            F.when(kept, J.integer_id(id_v)).alias("connection_id"),
            F.col("child_pos").cast("int").alias("child_pos"),
            F.when(kept, J.as_double(J.field(child, "$.PowerKW"))).alias("power_kw"),
        ).alias("_c"),
    )
    per_key = per_doc.groupBy("poi_uuid", F.col("_c.connection_id").alias("connection_id")).agg(
        F.min("_doc").alias("_doc"),
        F.min(F.struct("_doc.source_path", "_doc.pos", "_c.child_pos", "_c.power_kw")).alias("_first"),
    )
    return per_key.groupBy("poi_uuid").agg(
        F.min("_doc").alias("_doc"),
        F.count("connection_id").alias("n_connections"),
        F.sum(F.when(F.col("connection_id").isNotNull(), F.col("_first.power_kw"))).alias("total_kw"),
    ).select("poi_uuid", F.col("_doc.country").alias("country"), "n_connections", "total_kw")


def site_connection_counts(lines: DataFrame, country: str) -> DataFrame:
    """Sites whose address country is exactly ``country`` and that keep at
    least one connection, with their number of kept connections."""
    sites = _site_children(lines)
    return sites.where((F.col("country") == F.lit(country)) & (F.col("n_connections") > 0)).select(
        "poi_uuid", "n_connections"
    )


def country_totals(lines: DataFrame) -> DataFrame:
    """Per address country (NULL is a group): sites keeping a connection,
    kept connections and their total power."""
    sites = _site_children(lines).where(F.col("n_connections") > 0)
    return sites.groupBy("country").agg(
        F.count(F.lit(1)).alias("sites"),
        F.sum("n_connections").alias("connections"),
        F.sum("total_kw").cast("double").alias("total_kw"),
    )
