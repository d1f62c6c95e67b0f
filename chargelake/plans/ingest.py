"""Snapshot loads: staged batches merged into versioned site and connection tables.

Flow per job run (one state folder below ``spark.checkpoint.dir``):

1. **Stage.** All landed lines are parsed once; each snapshot's site batch
   (first valid document per UUID in ingest order, with its digest) and
   connection batch (first child per ``(poi_uuid, connection_id)`` over every
   copy of a site) are written partitioned by snapshot. Keys alone tell which rows
   have to be compared for that; all others are written where they were parsed.
2. **Merge.** Snapshots are applied in ``fetched_at`` order. The keys and digests of a
   batch are first compared with those of the table, which leaves the rows that change it.
   Only the key ranges that hold such rows are then written anew (see
   :mod:`chargelake.sources.ranged`); a table that nothing changes keeps its version.
   Documents and other values stay in the batch that brought them: a version names that
   batch, and they are joined to its rows when it is read as a whole.
3. **Check.** The rows that changed are checked against the tables' constraints; the
   first commit checks the tables as a whole.
4. **Commit.** A snapshot is complete when its commit record, naming both
   table versions and the counts, is published with an atomic rename. A
   restarted run resumes after the last commit; folders a stopped run left
   half-written are never referenced.

The commit record is written last, so readers always see both tables of one
snapshot or of the one before. Sites can be removed with their connections in the
same way, in a commit of their own or with a snapshot that no longer lists them.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargelake.operators import documents as D
from chargelake.operators import merge as M
from chargelake.operators.constraints import cascade_delete, changed_violations, violations
from chargelake.operators.dedupe import first_per_repeated_key, repeated_keys
from chargelake.session import configure, new_run_dir, session_time_zone
from chargelake.sources import fs
from chargelake.sources.ranged import RangedTable, Version
from chargelake.specs import CONNECTIONS, POIS, TableSpec

log = logging.getLogger(__name__)

StopHook = Callable[[str, int], None]


def utc_wall_clock(ts: Column, session_tz: str) -> Column:
    """A TIMESTAMP instant as TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.convert_timezone(F.lit(session_tz), F.lit("UTC"), ts.cast("timestamp_ntz"))


class ConstraintViolation(ValueError):
    """Merged tables that may not be published."""


@dataclass
class Commit:
    """The versions that hold after a snapshot, or after sites were removed.

    ``removed`` names the table of sites removed with this commit.
    """

    index: int
    snapshot: str
    pois: str
    connections: str | None
    counts: dict
    removed: str | None = None

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)


@dataclass
class Staged:
    """The batches of one load, in a folder partitioned by snapshot."""

    path: str
    schema: StructType
    snapshots: list[str]


class SnapshotMerge:
    """Applies staged snapshot batches to a site table and, optionally, a
    connection table, committing each snapshot's versions together."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        site_spec: TableSpec = POIS,
        connection_spec: TableSpec | None = CONNECTIONS,
        range_rows: int = 1_000_000,
    ):
        self.spark = configure(spark)
        self.state = state_dir.rstrip("/")
        self.site_spec = site_spec
        self.conn_spec = connection_spec
        self.tz = session_time_zone(spark)
        self.sites = RangedTable(spark, f"{self.state}/pois", site_spec.referring(), range_rows)
        self.children = RangedTable(spark, f"{self.state}/connections", connection_spec.referring(), range_rows) if connection_spec else None

    # -- staging -------------------------------------------------------------

    def staged(self, table: str) -> list[Staged]:
        """The batches of every load."""
        folder, found = f"{self.state}/staged/_{table}", []
        for load in fs.list_names(self.spark, folder):
            if load.endswith(".json"):
                record = json.loads(fs.read_text(self.spark, f"{folder}/{load}"))
                names = fs.list_names(self.spark, record["path"])
                snapshots = [n.split("=", 1)[1] for n in names if n.startswith("snapshot=")]
                found.append(Staged(record["path"], StructType.fromJson(record["schema"]), snapshots))
        return found

    def _stage_one(self, table: str, rows: DataFrame, keys: list[str], order: list[str], load: str, complete: Callable[[DataFrame], DataFrame], digest: Callable[[DataFrame], DataFrame]) -> None:
        pointer = f"{self.state}/staged/_{table}/{load}.json"
        if fs.exists(self.spark, pointer):
            return
        path = f"{self.state}/staged/{table}-{uuid.uuid4().hex[:12]}"
        repeated_keys(rows, keys).write.parquet(f"{path}-repeated")
        repeated = self.spark.read.schema("repeated bigint").parquet(f"{path}-repeated")
        snap = F.date_format(utc_wall_clock(F.col("fetched_at"), self.tz), "yyyyMMdd'T'HHmmss")
        batches = digest(first_per_repeated_key(rows, keys, order, repeated, complete)).withColumn("snapshot", snap)
        batches.write.partitionBy("snapshot").parquet(path)
        fs.write_text_atomically(self.spark, pointer, json.dumps({"path": path, "schema": batches.schema.jsonValue()}))

    def stage(self, valid: DataFrame, load: str = "first") -> None:
        """Write every snapshot's deduplicated batches once per ``load`` (kept on
        restart), partitioned by snapshot."""
        # Both batches come from the same parsed documents: keep them (memory,
        # spilling to disk) for the writes instead of parsing again.
        valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
        keys, order = ["fetched_at", "poi_uuid"], ["source_path", "pos"]
        named = valid.withColumn("poi_uuid", D.document_key())
        self._stage_one("pois", named, keys, order, load, lambda rows: D.site_rows(rows, key=F.col("poi_uuid")), D.with_site_digest if self.site_spec.hash_col else lambda rows: rows)
        if self.conn_spec is not None:
            children = D.connection_rows(valid)
            self._stage_one("connections", children, [*keys, "connection_id"], [*order, "child_pos"], load, lambda rows: rows, D.with_connection_digest)
        valid.unpersist()

    def snapshots(self) -> list[str]:
        return sorted({s for load in self.staged("pois") for s in load.snapshots})

    def _batch(self, table: str, snapshot: str) -> DataFrame:
        """The staged rows of ``snapshot``; none where its sites have no connections."""
        load = max(self.staged(table), key=lambda load: snapshot in load.snapshots)
        df = self._load_rows(load).where(F.col("snapshot") == F.lit(snapshot))
        return df.withColumn("_batch_ts", utc_wall_clock(F.col("fetched_at"), self.tz))

    def _load_rows(self, load: Staged) -> DataFrame:
        """The rows of every batch of a load; ``batch`` is the batch's own name."""
        folder = load.path.rsplit("/", 1)[1]
        rows = self.spark.read.schema(load.schema).parquet(load.path)
        return rows.withColumn("batch", F.concat(F.lit(f"{folder}/"), F.col("snapshot")))

    # -- commits -------------------------------------------------------------

    @property
    def commit_dir(self) -> str:
        return f"{self.state}/_commits"

    def commits(self) -> list[Commit]:
        out = []
        for name in fs.list_names(self.spark, self.commit_dir):
            if name.endswith(".json"):
                data = json.loads(fs.read_text(self.spark, f"{self.commit_dir}/{name}"))
                out.append(Commit(**data))
        return sorted(out, key=lambda c: c.index)

    def _publish(self, commit: Commit) -> None:
        fs.write_text_atomically(self.spark, f"{self.commit_dir}/{commit.index:05d}.json", commit.to_json())

    def _start(self, pois: DataFrame | None, connections: DataFrame | None) -> list[Version | None]:
        """The versions to go on from: the last commit's, or the given tables cut into ranges.

        Empty tables take their ranges from the first staged snapshot.
        """
        record = f"{self.state}/_start.json"
        last = self.commits()[-1:]
        if last or fs.exists(self.spark, record):
            paths = [last[0].pois, last[0].connections] if last else json.loads(fs.read_text(self.spark, record))
            return [table.open(path) if path else None for table, path in zip((self.sites, self.children), paths)]
        started: list[Version | None] = []
        for name, table, given in (("pois", self.sites, pois), ("connections", self.children, connections)):
            if table is None:
                started.append(None)
                continue
            rows = table.spec.conform(given) if given is not None else table.spec.empty(self.spark)
            keys = rows.select(table.key)
            if self.staged(name) and keys.isEmpty():
                keys = self._batch(name, self.snapshots()[0]).select(table.key)
            planned = table.plan(keys)
            top = rows.agg(F.max(table.spec.surrogate)).first()[0] if table.spec.surrogate and given is not None else 0
            started.append(table.write(planned, rows, [r.number for r in planned.ranges], 0, top or 0))
        fs.write_text_atomically(self.spark, record, json.dumps([v.path if v else None for v in started]))
        return started

    # -- merging -------------------------------------------------------------

    def _merge(self, name: str, index: int, snapshot: str, version: Version) -> tuple[Version, dict, DataFrame]:
        """Merge a batch: the new version, the action counts, and the rows that changed."""
        table = self.sites if name == "pois" else self.children
        spec, keys = table.spec, list(table.spec.keys)
        ingest_order = ["source_path", "pos", "child_pos"] if spec.surrogate else []
        kept = [c for c in spec.values if c not in spec.left_in_batch]
        batch = self._batch(name, snapshot).select(*keys, *kept, "_batch_ts", *ingest_order)
        action, obs = F.col("_action"), Observation(f"{name}_{index}_{uuid.uuid4().hex[:8]}")
        compared = M.compare(batch, table.read(version), keys, spec.hash_col).observe(
            obs,
            F.count(F.lit(1)).alias("attempted"),
            *(F.count_if(action == a).alias(a) for a in ("inserted", "updated", "skipped")),
        )
        path = f"{self.state}/changes/{name}-{index:05d}-{uuid.uuid4().hex[:12]}"
        compared.where(action != "skipped").write.parquet(path)
        counts = {k: int(v) for k, v in obs.get.items()}
        changes = self.spark.read.schema(compared.schema).parquet(path)
        for column in spec.audit:
            changes = changes.withColumn(column, F.col("_batch_ts"))
        for column in spec.left_in_batch:
            changes = changes.withColumn(column, F.lit(None).cast(spec.schema[column].dataType))
        top = version.top
        if spec.surrogate:
            inserted = M.dense_ids(changes.where(action == "inserted"), ingest_order, top, id_col=spec.surrogate)
            others = changes.where(action != "inserted").withColumn(spec.surrogate, F.lit(None).cast("bigint"))
            changes = others.unionByName(inserted) if counts["inserted"] else others
            top += counts["inserted"]
        if counts["inserted"] + counts["updated"]:
            touched = table.touched(version, changes)
            merged = M.apply_changes(table.read(version, touched), changes, keys, spec.values)
            version = table.write(version, merged, touched, index, top)
        log.info("snapshot %s %s: %s", snapshot, name, counts)
        return version, counts, changes

    def _remove(self, index: int, keys: DataFrame, sites: Version, children: Version) -> tuple[Version, Version, str | None]:
        """Take the sites in ``keys`` and their connections out of both tables.

        Also returns the table of removed sites: ``poi_uuid`` and the number of
        connections removed with each. None where the table holds none of the sites.
        """
        path = f"{self.state}/removed/{index:05d}-{uuid.uuid4().hex[:12]}"
        *_, report = cascade_delete(self.sites.read(sites), self.children.read(children), keys)
        report.write.parquet(path)
        removed = self.spark.read.schema(report.schema).parquet(path)
        near_sites, near_children = self.sites.touched(sites, removed), self.children.touched(children, removed.where("n_connections_deleted > 0"))
        kept = cascade_delete(self.sites.read(sites, near_sites), self.children.read(children, near_children), removed)
        if near_children:
            children = self.children.write(children, kept[1], near_children, index)
        if near_sites:
            return self.sites.write(sites, kept[0], near_sites, index), children, path
        return sites, children, None

    def run(
        self,
        pois: DataFrame | None,
        connections: DataFrame | None,
        valid: DataFrame,
        until: str | None = None,
        stop_hook: StopHook | None = None,
        load: str = "first",
        unlisted: int | None = None,
    ) -> list[Commit]:
        """Stage, then apply every snapshot that has no commit yet.

        ``pois`` and ``connections`` are the tables before the first snapshot.
        ``load`` names the input: each load is staged once, so later snapshots
        come under a new name. They must be later than those already merged.
        ``until`` stops after the given one. With ``unlisted``, sites that so many snapshots
        in a row don't list are removed with their connections. ``stop_hook(step, index)``
        is called after each step
        (``staged``, ``pois_written``, ``connections_written``, ``committed``);
        raising from it simulates a stop.
        """
        self.stage(valid, load)
        hook = stop_hook or (lambda _step, _i: None)
        hook("staged", -1)
        done = self.commits()
        merged_before = {c.snapshot for c in done}
        todo = [s for s in self.snapshots() if s not in merged_before]
        if todo and done and todo[0] < max(merged_before):
            raise ValueError(f"snapshot {todo[0]} is older than the merged {max(merged_before)}")
        sites, children = self._start(pois, connections)
        for index, snap in enumerate(todo, start=done[-1].index + 1 if done else 0):
            sites, children, commit = self._apply(index, snap, sites, children, hook, unlisted)
            self._publish(commit)
            hook("committed", index)
            if until is not None and snap == until:
                break
        return self.commits()

    def _apply(self, index: int, snap: str, sites: Version, children: Version | None, hook: StopHook, unlisted: int | None = None):
        """Merge one snapshot into both tables and check what it changed."""
        before = sites, children
        sites, site_counts, changed_sites = self._merge("pois", index, snap, sites)
        hook("pois_written", index)
        counts, removed = {"pois": site_counts}, None
        if children is not None:
            children, counts["connections"], changed_children = self._merge("connections", index, snap, children)
            hook("connections_written", index)
            snapshots = self.snapshots()
            recent = snapshots[: snapshots.index(snap) + 1][-unlisted:] if unlisted else []
            if unlisted and len(recent) == unlisted:
                listed = reduce(DataFrame.unionByName, [self._batch("pois", s).select("poi_uuid") for s in recent])
                missing = self.sites.read(sites).select("poi_uuid").join(listed, "poi_uuid", "left_anti")
                sites, children, removed = self._remove(index, missing, sites, children)
            if (sites, children) != before or not self.commits():
                self._refuse_violations(sites, children, changed_sites, changed_children, removed)
        return sites, children, Commit(index, snap, sites.path, children.path if children else None, counts, removed)

    def _refuse_violations(self, sites: Version, children: Version, changed_sites: DataFrame, changed_children: DataFrame, removed: str | None) -> None:
        """Raise before a commit whose tables break a constraint; the last one stays."""
        tables = self.sites.read(sites), self.children.read(children)
        if self.commits():
            gone = self.spark.read.parquet(removed) if removed else None
            found = changed_violations(*tables, changed_sites, changed_children, gone)
        else:
            found = violations(*tables)
        breaches = found.take(5)
        if breaches:
            raise ConstraintViolation("not published, constraints broken: " + "; ".join(f"{b.table_name} {b.rule} {b.key_text}" for b in breaches))

    def reload(self, snapshot: str) -> dict:
        """Merge ``snapshot``'s batch again into the latest committed tables.

        Returns the action counts; a new commit (and table version) is made
        only when a row changes.
        """
        last = self.commits()[-1]
        *_, commit = self._apply(last.index + 1, snapshot, *self._start(None, None), lambda _step, _i: None)
        if (commit.pois, commit.connections) != (last.pois, last.connections):
            self._publish(commit)
        return commit.counts

    def remove_sites(self, pois: DataFrame, connections: DataFrame, keys: DataFrame) -> DataFrame:
        """Remove sites and their connections from both tables in one commit.

        ``pois`` and ``connections`` are the tables before the first commit. Returns the
        sites removed, with their number of connections. Earlier versions keep the rows, and a
        later snapshot that lists such a site inserts it as new.
        """
        sites, children = self._start(pois, connections)
        last = self.commits()[-1:]
        index = last[0].index + 1 if last else 0
        sites, children, removed = self._remove(index, keys, sites, children)
        if removed is None:
            return self.spark.createDataFrame([], "poi_uuid string, n_connections_deleted bigint")
        self._publish(Commit(index, last[0].snapshot if last else "", sites.path, children.path, {}, removed))
        return self.spark.read.parquet(removed)

    def add(self, pois: DataFrame, connections: DataFrame, valid: DataFrame, load: str) -> DataFrame:
        """Merge a further load and return the rows it inserted or updated.

        ``pois`` and ``connections`` are the tables before the first commit.
        Columns: ``table_name``, the key columns, ``action`` and ``payload_hash``.
        """
        before = self.tables(pois, connections, whole=False)
        self.run(pois, connections, valid, load=load)
        after = self.tables(pois, connections, whole=False)
        sites, children = (M.changed_rows(*pair, spec.keys) for *pair, spec in zip(before, after, (self.site_spec, self.conn_spec)))
        sites = sites.withColumn("connection_id", F.lit(None).cast("bigint"))
        named = sites.withColumn("table_name", F.lit("pois")).unionByName(children.withColumn("table_name", F.lit("connections")))
        return named.select("table_name", "poi_uuid", "connection_id", "action", "payload_hash")

    # -- reading -------------------------------------------------------------

    def at(self, commit: Commit, whole: bool = True) -> tuple[DataFrame, DataFrame | None]:
        """Both tables as they were after ``commit``.

        Without ``whole``, the values left in the batches are missing and cost nothing.
        """
        found: list[DataFrame | None] = []
        for name, table, path in (("pois", self.sites, commit.pois), ("connections", self.children, commit.connections)):
            rows = table.read(table.open(path)) if path else None
            if rows is not None:
                rows = self._with_values(name, rows, commit) if whole else rows.drop("batch", *table.spec.left_in_batch)
            found.append(rows)
        return found[0], found[1]

    def _with_values(self, name: str, rows: DataFrame, commit: Commit) -> DataFrame:
        """The rows of a version with the values that were left in their batches."""
        spec = self.site_spec if name == "pois" else self.conn_spec
        merged = max(c.snapshot for c in self.commits() if c.index <= commit.index)
        names = {c: f"_b_{c}" for c in ("batch", *spec.keys, *spec.left_in_batch)}
        loads = [
            self._load_rows(load).where(F.col("snapshot") <= merged).select(*(F.col(c).alias(n) for c, n in names.items()))
            for load in self.staged(name)
            if any(s <= merged for s in load.snapshots)
        ]
        if not loads:
            return rows.select(*spec.columns)
        same = [F.col(c) == F.col(names[c]) for c in ("batch", *spec.keys)]
        joined = rows.join(reduce(DataFrame.unionByName, loads), same, "left")
        own = F.col("batch").isNull()
        return joined.select(*(F.when(own, F.col(c)).otherwise(F.col(names[c])).alias(c) if c in spec.left_in_batch else c for c in spec.columns))

    def tables(self, pois: DataFrame, connections: DataFrame, whole: bool = True) -> tuple[DataFrame, DataFrame]:
        """Both tables as last committed, or as given where nothing is."""
        last = self.commits()[-1:]
        return self.at(last[0], whole) if last else (self.site_spec.conform(pois), self.conn_spec.conform(connections))

    def latest(self, whole: bool = True) -> tuple[DataFrame, DataFrame | None]:
        return self.at(self.commits()[-1], whole)

    def version_log(self) -> DataFrame:
        """Per committed snapshot, the versions of both tables, their rows and how
        many of them the snapshot inserted or updated. Versions stay readable."""
        rows = []
        for c in self.commits():
            changed = [c.counts[t]["inserted"] + c.counts[t]["updated"] if t in c.counts else 0 for t in ("pois", "connections")]
            sizes = [self.sites.open(c.pois).rows, self.children.open(c.connections).rows]
            rows.append((c.snapshot, version_number(c.pois), version_number(c.connections), *sizes, *changed))
        schema = (
            "snapshot string, pois_version bigint, connections_version bigint, n_pois bigint, "
            "n_connections bigint, pois_changed bigint, connections_changed bigint"
        )
        return self.spark.createDataFrame(rows, schema)

    def action_log(self) -> DataFrame:
        """Per committed snapshot and table: attempted, inserted, updated, skipped."""
        rows = []
        for c in self.commits():
            for table, n in c.counts.items():
                rows.append((c.snapshot, table, n["attempted"], n["inserted"], n["updated"], n["skipped"]))
        schema = "snapshot string, table_name string, attempted bigint, inserted bigint, updated bigint, skipped bigint"
        return self.spark.createDataFrame(rows, schema)


def version_number(path: str) -> int:
    """The number in a version's name; it grows with every new version."""
    return int(path.rsplit("/v", 1)[1].split("-")[0])


def snapshot_instant(snapshot: Column) -> Column:
    """The snapshot label (UTC ``yyyyMMdd'T'HHmmss``) back as a TIMESTAMP."""
    return F.to_timestamp(F.concat(snapshot, F.lit("Z")), "yyyyMMdd'T'HHmmssX")


def two_batch_site_actions(spark: SparkSession, first: DataFrame, second: DataFrame) -> DataFrame:
    """Load ``first`` into an empty site table, merge ``second`` and count
    what it does to each parent (untouched, updated, skipped, inserted).

    Both inputs are line frames ``(source_path, pos, fetched_at, body,
    country_tag)``.
    """
    job = SnapshotMerge(spark, new_run_dir(spark, "two_batch_load"), connection_spec=None)
    commits = job.run(None, None, D.classify(first.unionByName(second)).where(F.col("valid")))
    # Batches of one time are one snapshot, which is then merged into itself.
    counts = (commits[-1].counts if len(commits) > 1 else job.reload(job.snapshots()[0]))["pois"]
    loaded = commits[0].counts["pois"]["inserted"]
    actions = {a: counts[a] for a in ("inserted", "updated", "skipped")}
    actions["untouched"] = loaded - actions["updated"] - actions["skipped"]
    return spark.createDataFrame([(a, n) for a, n in actions.items() if n], "action string, parents bigint")
