"""Structured Streaming jobs over the landing zone, read in arrival order.

The landing folder receives Parquet files of landed lines (``source_path``,
``pos``, ``fetched_at``, ``landed_at``, ``body``) as they arrive. Every job
keeps its progress and state in a checkpoint folder, so a stopped job restarts
where it left off, and writes results with exactly-once sinks: the file sink,
or ``foreachBatch`` writes keyed by batch id, which a replayed batch
overwrites rather than duplicates.

* :func:`start_dedup` drops lines landed twice, however late (its state keeps
  every line identity seen, in the RocksDB state store).
* :func:`start_snapshot_counts` counts lines and valid documents per snapshot
  and file country, dropping lines that land more than ten days after their
  fetch; the event-time watermark on ``fetched_at`` lets the state of old
  snapshots be evicted.
* :func:`start_quarantine` writes the lines that can't become a site, with the reason.
* :func:`start_site_ingest` keeps the parsed lines. Per site and snapshot the first line
  in ingest order wins, whatever its arrival time. A micro-batch finds the winners by keys
  and digests alone, and writes the rows of the sites for which it changed one, so the
  final table equals applying the snapshots in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargelake.operators import documents as D
from chargelake.session import configure
from chargelake.sources import fs
from chargelake.specs import POIS

LINE_SCHEMA = "source_path string, fetched_at timestamp, pos int, landed_at timestamp, body string"
ACCEPT_LATE = "10 days"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare(spark: SparkSession) -> None:
    configure(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != STATE_STORE:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def read_landing_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream, oldest files first."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def start_dedup(spark: SparkSession, folder: str, sink: str, checkpoint: str) -> StreamingQuery:
    """Emit each ``(source_path, pos)`` once, to a Parquet file sink."""
    _prepare(spark)
    lines = read_landing_stream(spark, folder).dropDuplicates(["source_path", "pos"])
    return (
        lines.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/batch={batch_id:08d}")

    return write


def read_changelog(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Latest value per key of a changelog written by the update-mode jobs."""
    if not fs.exists(spark, path):
        raise FileNotFoundError(path)
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c not in ("_batch", "batch")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return latest.select(*keys, *[F.col("_v." + c).alias(c) for c in values])


def start_snapshot_counts(spark: SparkSession, folder: str, changelog: str, checkpoint: str) -> StreamingQuery:
    """Lines and valid documents per snapshot and file country."""
    _prepare(spark)
    lines = D.loaded_lines(read_landing_stream(spark, folder))
    on_time = lines.where(F.col("landed_at") <= F.col("fetched_at") + F.expr(f"INTERVAL {ACCEPT_LATE}"))
    once = on_time.withWatermark("fetched_at", ACCEPT_LATE).dropDuplicates(["source_path", "pos", "fetched_at"])
    classified = D.classify(once)
    counts = classified.groupBy("fetched_at", F.col("country_tag").alias("country")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("valid_documents")
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(changelog))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _classified_stream(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """The lines of the landing folder, parsed by all cores however few files hold them."""
    lines = D.loaded_lines(read_landing_stream(spark, folder, files_per_batch))
    dealt = lines.repartition(spark.sparkContext.defaultParallelism, "source_path", "pos")
    return D.with_reason(D.classify(dealt))


def start_quarantine(spark: SparkSession, folder: str, sink: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Write each line that can't become a site, with its reason, to a Parquet file sink."""
    _prepare(spark)
    rejected = _classified_stream(spark, folder, files_per_batch).where(F.col("reason").isNotNull())
    return (
        rejected.select("source_path", "pos", "fetched_at", "landed_at", "body", "reason")
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_site_ingest(
    spark: SparkSession, folder: str, stored_pois: str, state: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Maintain the site table under ``state`` from the landing stream.

    ``stored_pois`` is the Parquet site table before the stream starts.
    """
    _prepare(spark)
    rows = D.with_site_digest(D.site_rows(_classified_stream(spark, folder, files_per_batch).where(F.col("valid"))))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch overwrites its own folders and reads none of a later one.
        lines = batch.withColumn("line", F.monotonically_increasing_id())
        lines.write.mode("overwrite").parquet(f"{state}/lines/batch={batch_id:08d}")
        held = spark.read.schema(lines.schema.add("batch", "long")).parquet(f"{state}/lines").where(F.col("batch") <= batch_id)
        rebuild_sites(spark, stored_pois, held, batch_id).write.mode("overwrite").parquet(f"{state}/sites/batch={batch_id:08d}")

    return (
        rows.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def rebuild_sites(spark: SparkSession, stored_pois: str, lines: DataFrame, batch_id: int) -> DataFrame:
    """Rows of the sites for which batch ``batch_id`` changed a snapshot's winning line,
    after applying each snapshot's winner to the stored row in snapshot order.

    A snapshot updates the row when its digest differs from the row's digest at
    that point (or that digest is NULL), which is the digest of the previous
    appearance, or of the stored row for the first one. The last updating
    snapshot gives the values; the first appearance of a new UUID gives its
    timestamps. Documents are read only once it is known which ones are needed.
    """
    from chargelake.plans.ingest import utc_wall_clock
    from chargelake.session import session_time_zone

    # Of a line landed twice the earlier copy wins, so that repeats change no site.
    first = F.min(F.struct("source_path", "pos", "batch", "line", "payload_hash")).alias("w")
    winners = lines.groupBy("poi_uuid", "fetched_at").agg(first).select("poi_uuid", "fetched_at", "w.batch", "w.line", "w.payload_hash")
    site = Window.partitionBy("poi_uuid")
    order = site.orderBy("fetched_at")
    seq = winners.withColumn("_last", F.max("batch").over(site)).where(F.col("_last") == batch_id)
    seq = seq.withColumn("_n", F.row_number().over(order)).withColumn("_prev", F.lag("payload_hash").over(order))
    stored = POIS.conform(spark.read.parquet(stored_pois))
    known = stored.select("poi_uuid", F.col("payload_hash").alias("_stored_hash"), F.lit(True).alias("_stored"))
    prev = F.when(F.col("_n") == 1, F.col("_stored_hash")).otherwise(F.col("_prev"))
    changes = prev.isNull() | (prev != F.col("payload_hash"))
    latest = F.max_by(F.struct("batch", "line"), F.when(changes, F.col("fetched_at"))).alias("_at")
    sites = seq.join(known, "poi_uuid", "left").groupBy("poi_uuid").agg(
        latest, F.min("fetched_at").alias("_first"), F.bool_or("_stored").alias("_stored")
    )
    sites = sites.select("poi_uuid", "_at.batch", "_at.line", "_first", F.coalesce("_stored", F.lit(False)).alias("_stored"))
    # The keys are the small side, so documents are neither sorted nor held in memory.
    new = lines.join(sites.hint("shuffle_hash"), ["poi_uuid", "batch", "line"])
    times = stored.select("poi_uuid", *(F.col(c).alias(f"_{c}") for c in POIS.audit))
    seen = utc_wall_clock(F.col("_first"), session_time_zone(spark))
    new = new.join(times, "poi_uuid", "left").select(
        "poi_uuid", *POIS.values, *(F.when(F.col("_stored"), F.col(f"_{c}")).otherwise(seen).alias(c) for c in POIS.audit)
    )
    same = stored.join(sites.where(F.col("batch").isNull()), "poi_uuid", "left_semi")
    return new.select(*POIS.columns).unionByName(same)


def read_site_table(spark: SparkSession, stored_pois: str, state: str) -> DataFrame:
    """The site table the ingest stream maintains: for each UUID its latest
    rebuilt row, and the stored row for UUIDs the stream never touched."""
    rebuilt = spark.read.parquet(f"{state}/sites")
    latest = rebuilt.groupBy("poi_uuid").agg(F.max_by(F.struct(*POIS.columns), F.col("batch")).alias("_r")).select(
        *[F.col("_r." + c).alias(c) for c in POIS.columns]
    )
    stored = POIS.conform(spark.read.parquet(stored_pois))
    return latest.unionByName(stored.join(latest.select("poi_uuid"), "poi_uuid", "left_anti"))
