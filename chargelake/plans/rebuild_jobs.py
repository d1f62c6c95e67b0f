"""Rebuilding the stored tables from the original documents they keep.

After a mapping change, or when typed columns were damaged, the documents in
``stored_pois.raw_json`` are read again by today's rules. Nothing is fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.functions import jsonvalue as J
from chargelake.operators import documents as D
from chargelake.operators.dedupe import first_per_key
from chargelake.session import configure, new_run_dir
from chargelake.sources.tables import scan_pois
from chargelake.specs import POIS


def stored_documents(pois: DataFrame) -> DataFrame:
    """Stored site rows with their document in ``doc``, NULL where it can't be read.

    A document may have been encoded twice: then its JSON value is a string that
    holds the document. Only JSON objects count.
    """
    once = J.with_strict_json(pois, "raw_json", "_once")
    twice = J.with_strict_json(J.compute_once(once, _inner=J.as_string(F.col("_once"))), "_inner", "_twice")
    value = F.coalesce(F.col("_twice"), F.when(F.col("_inner").isNull(), F.col("_once")))
    found = J.compute_once(twice, _value=value)
    doc = F.when(J.kind(F.col("_value")) == "object", F.col("_value"))
    return J.compute_once(found, doc=doc).drop("_once", "_inner", "_twice", "_value")


def rebuild(pois: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(sites, connections, unreadable sites) made from the stored documents alone.

    The stored key identifies a site, whatever its document says, and the time it was
    stored stays. Of rows with one key the same one wins every time.
    """
    rows = stored_documents(pois).select(
        F.lit("stored").alias("source_path"),
        F.hash("raw_json").alias("pos"),
        F.col("updated_at").alias("fetched_at"),
        "poi_uuid",
        "created_at",
        "doc",
    )
    readable = rows.where(F.col("doc").isNotNull())
    key = F.col("poi_uuid")
    stored = {"raw_json": F.to_json("doc"), "created_at": F.col("created_at"), "updated_at": F.col("fetched_at")}
    sites = first_per_key(D.site_rows(readable, raw_json=False, extra=stored, key=key), ["poi_uuid"], ["pos"])
    children = D.connection_rows(readable, key=key)
    connections = first_per_key(children, ["poi_uuid", "connection_id"], ["pos", "child_pos"])
    return POIS.conform(D.with_site_digest(sites)), connections, rows.where(F.col("doc").isNull()).select("poi_uuid")


def rebuild_tables_from_raw_json(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild both tables from the stored documents and write them, with a report of
    the sites whose document can't be read; returns the connections."""
    configure(spark)
    sites, connections, unreadable = rebuild(scan_pois(spark, base))
    run = new_run_dir(spark, "rebuilt_tables")
    sites.write.parquet(f"{run}/pois")
    columns = ["poi_uuid", "connection_id", "connection_type", "power_kw", "voltage", "amperage"]
    D.with_connection_digest(connections).select(*columns, "raw_json", "payload_hash").write.parquet(f"{run}/connections")
    unreadable.write.parquet(f"{run}/unreadable")
    return spark.read.parquet(f"{run}/connections").select(*columns)
