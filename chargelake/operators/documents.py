"""Landed site documents: classification, quarantine and typed extraction.

The landing zone holds one site document per line, with the line's file path
and 0-based position. Everything here is a narrow per-line projection, except
:func:`distinct_lines`, which shuffles on the line identity ``(source_path,
pos)`` to drop lines landed more than once.

Ingest order is ``(source_path, pos, child_pos)``; those control columns never
enter a content digest, so a reordered feed does not look changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.functions import canonical as C
from chargelake.functions import jsonvalue as J

# File names of per-country landed files; consolidated copies such as
# pois_all.json do not match and are never read as input.
COUNTRY_FILE = r"^pois_[A-Z]{2}\.json$"

# Top-level fields the site table maps; all others are overflow.
MAPPED_SITE_FIELDS = ("UUID", "AddressInfo", "Connections", "country_code")


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_country(path: Column) -> Column:
    """The XX of a ``pois_XX.json`` path: the second '_' token of the file stem."""
    return F.regexp_extract(file_name(path), r"^pois_([A-Z]{2})\.json$", 1)


def loaded_lines(site_documents: DataFrame) -> DataFrame:
    """Lines of per-country files only, with their file country as ``country_tag``."""
    return site_documents.where(file_name(F.col("source_path")).rlike(COUNTRY_FILE)).withColumn(
        "country_tag", file_country(F.col("source_path"))
    )


def spread_lines(lines: DataFrame) -> DataFrame:
    """``lines`` dealt out by line where their files give fewer tasks than there are cores.

    Parsing costs far more than moving the text, so a few large files shouldn't hold it up.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(cores, "source_path", "pos") if lines.rdd.getNumPartitions() < cores else lines


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(source_path, pos)``.

    Rows with the same ``(source_path, pos)`` are copies of one landed line,
    so dropping whole-row duplicates keeps one row per line; it runs as a
    hash aggregation keyed on the rows (partial per partition, spilling when
    needed) rather than a sort of every document.
    """
    return lines.distinct()


def _first_char(text: Column) -> Column:
    return F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)


def classify(lines: DataFrame) -> DataFrame:
    """Parse each line strictly and add ``doc`` (VARIANT), ``status`` and
    ``valid``.

    status: ``null_body``, ``malformed`` (not one strict RFC 8259 value),
    ``not_object`` or ``ok``. ``valid`` additionally needs a truthy UUID.
    """
    parsed = J.with_strict_json(lines, "body", "doc")
    status = (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(F.col("doc").isNull(), F.lit("malformed"))
        .when(_first_char(F.col("body")) != "{", F.lit("not_object"))
        .otherwise(F.lit("ok"))
    )
    uuid_v = J.field(F.col("doc"), "$.UUID")
    return parsed.withColumn("status", status).withColumn(
        "valid", (F.col("status") == "ok") & J.truthy(uuid_v)
    )


def with_reason(classified: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a line breaks, NULL for valid documents."""
    return classified.withColumn(
        "reason",
        F.when(F.col("status") != "ok", F.col("status")).when(
            ~F.col("valid"), F.lit("missing_uuid")
        ),
    )


def valid_documents(site_documents: DataFrame) -> DataFrame:
    """Distinct loaded lines whose body is a JSON object with a truthy UUID."""
    return classify(distinct_lines(loaded_lines(site_documents))).where(F.col("valid"))


def parse_summary(classified: DataFrame) -> DataFrame:
    """Per line: status plus UUID, numeric site ID and number of children."""
    ok = F.col("status") == "ok"
    doc = F.col("doc")
    conns = J.as_array(J.field(doc, "$.Connections"))
    return classified.select(
        "source_path",
        "pos",
        "fetched_at",
        "status",
        F.when(ok, J.as_string(J.field(doc, "$.UUID"))).alias("uuid"),
        F.when(ok, J.integer_id(J.field(doc, "$.ID"))).alias("site_id"),
        F.when(ok, F.size(conns)).cast("int").alias("n_connections"),
    )


def document_key() -> Column:
    """The site key that a document in column ``doc`` names itself."""
    return J.key_text(J.field(F.col("doc"), "$.UUID"))


def site_rows(
    valid: DataFrame, raw_json: bool = True, extra: dict[str, Column] | None = None, key: Column | None = None
) -> DataFrame:
    """Typed site rows of valid documents (before deduplication).

    ``raw_json`` is the document's JSON, numbers with all their digits, with its
    top-level ``country_code`` set to the file country; the table's ``country_code``
    column still comes from the address. Pass ``raw_json=False`` when the
    column is not needed, to skip printing every document. ``extra`` adds
    columns computed from ``doc``. ``key`` is the site key, by default the
    document's own.
    """
    doc = F.col("doc")
    extra = extra or {}
    rows = valid.select(
        "source_path",
        "pos",
        "fetched_at",
        (document_key() if key is None else key).alias("poi_uuid"),
        J.as_string(J.field(doc, "$.AddressInfo.Country.ISOCode")).alias("country_code"),
        J.as_string(J.field(doc, "$.AddressInfo.Title")).alias("title"),
        J.as_double(J.field(doc, "$.AddressInfo.Latitude")).alias("latitude"),
        J.as_double(J.field(doc, "$.AddressInfo.Longitude")).alias("longitude"),
        *[e.alias(n) for n, e in extra.items()],
        *([doc, "country_tag"] if raw_json else []),
    )
    if not raw_json:
        return rows
    tagged = J.text_with_top_level_field(doc, "country_code", F.col("country_tag"))
    return rows.withColumn("raw_json", tagged).drop("doc", "country_tag")


def _site_digest(lat_json: Column, lon_json: Column, raw_json: Column) -> Column:
    return C.sha256_hex(
        C.object_json(
            {
                "country_code": C.json_string(F.col("country_code")),
                "latitude": lat_json,
                "longitude": lon_json,
                "poi_uuid": C.json_string(F.col("poi_uuid")),
                "raw_json": F.coalesce(raw_json, F.lit("null")),
                "title": C.json_string(F.col("title")),
            }
        )
    )


def with_site_digest(rows: DataFrame, raw_json: Column | None = None) -> DataFrame:
    """Add ``payload_hash``: SHA-256 of the canonical JSON of the site row.
    The document enters as canonical text: ``raw_json`` where given, otherwise
    made from the column of that name."""
    staged = C.with_number_json(rows, ["latitude", "longitude"])
    if raw_json is None:
        staged = C.with_canonical_text(staged, F.col("raw_json"), "raw_canonical")
        raw_json = F.col("raw_canonical")
    digest = _site_digest(F.col("latitude_json"), F.col("longitude_json"), raw_json)
    return staged.withColumn("payload_hash", digest).drop("latitude_json", "longitude_json", "raw_canonical")


def _children(valid: DataFrame, key: Column | None) -> DataFrame:
    doc = F.col("doc")
    return valid.select(
        "source_path",
        "pos",
        "fetched_at",
        (document_key() if key is None else key).alias("poi_uuid"),
        F.posexplode(J.as_array(J.field(doc, "$.Connections"))).alias("child_pos", "child"),
    ).withColumn("child_pos", F.col("child_pos").cast("int"))


def classify_children(valid: DataFrame, key: Column | None = None) -> DataFrame:
    """Every element of ``Connections`` of valid documents, with ``reason``
    (``not_object``, ``falsy_id``, ``bad_id`` or NULL when kept)."""
    children = _children(valid, key)
    child = F.col("child")
    id_v = J.field(child, "$.ID")
    is_object = J.kind(child) == "object"
    reason = (
        F.when(~is_object, F.lit("not_object"))
        .when(~J.truthy(id_v), F.lit("falsy_id"))
        .when(J.integer_id(id_v).isNull(), F.lit("bad_id"))
    )
    return children.withColumn("reason", reason)


def connection_rows(valid: DataFrame, raw_json: bool = True, key: Column | None = None) -> DataFrame:
    """Typed connection rows: children that are objects with a truthy integer ID.

    ``raw_json`` is the JSON of the child, numbers with all their digits; ``raw_json=False`` skips it.
    ``key`` is the site key, by default the document's own.
    """
    child = F.col("child")
    rows = (
        classify_children(valid, key)
        .where(F.col("reason").isNull())
        .select(
            "source_path",
            "pos",
            "child_pos",
            "fetched_at",
            "poi_uuid",
            J.integer_id(J.field(child, "$.ID")).alias("connection_id"),
            J.as_string(J.field(child, "$.ConnectionType.Title")).alias("connection_type"),
            J.as_double(J.field(child, "$.PowerKW")).alias("power_kw"),
            J.as_rounded_int(J.field(child, "$.Voltage")).alias("voltage"),
            J.as_rounded_int(J.field(child, "$.Amps")).alias("amperage"),
            *([child] if raw_json else []),
        )
    )
    if not raw_json:
        return rows
    return rows.withColumn("raw_json", F.to_json(child)).drop("child")


def with_connection_digest(rows: DataFrame) -> DataFrame:
    """Add ``payload_hash``: SHA-256 of the canonical JSON of the connection
    row's seven value columns."""
    staged = C.with_canonical_text(C.with_number_json(rows, ["power_kw"]), F.col("raw_json"), "raw_canonical")
    digest = C.sha256_hex(
        C.object_json(
            {
                "amperage": C.int_json(F.col("amperage")),
                "connection_id": C.long_json(F.col("connection_id")),
                "connection_type": C.json_string(F.col("connection_type")),
                "poi_uuid": C.json_string(F.col("poi_uuid")),
                "power_kw": F.col("power_kw_json"),
                "raw_json": F.coalesce(F.col("raw_canonical"), F.lit("null")),
                "voltage": C.int_json(F.col("voltage")),
            }
        )
    )
    return staged.withColumn("payload_hash", digest).drop("power_kw_json", "raw_canonical")


def coerced_numbers(valid: DataFrame) -> DataFrame:
    """Kept children with their raw Voltage kind and typed voltage, amperage, power."""
    child = F.col("child")
    volt = J.field(child, "$.Voltage")
    k = J.kind(volt)
    voltage_kind = (
        F.when(k.isNull(), F.lit("absent"))
        .when(k == "number", F.lit("number"))
        .when(k == "string", F.lit("text"))
        .when(k == "null", F.lit("null"))
        .otherwise(F.lit("other"))
    )
    return (
        classify_children(valid)
        .where(F.col("reason").isNull())
        .select(
            "source_path",
            "pos",
            "child_pos",
            voltage_kind.alias("voltage_kind"),
            J.as_rounded_int(volt).alias("voltage"),
            J.as_rounded_int(J.field(child, "$.Amps")).alias("amperage"),
            J.as_double(J.field(child, "$.PowerKW")).alias("power_kw"),
        )
    )


def overflow_fields(valid: DataFrame) -> DataFrame:
    """Unmapped top-level fields of each document, packed into one JSON object."""
    m = J.as_object_map(F.col("doc"))
    mapped = F.array(*[F.lit(n) for n in MAPPED_SITE_FIELDS])
    extra = F.map_filter(m, lambda k, _v: ~F.array_contains(mapped, k))
    rows = J.compute_once(
        valid.select("source_path", "pos", "doc"), _extra=extra
    ).select(
        "source_path",
        "pos",
        J.key_text(J.field(F.col("doc"), "$.UUID")).alias("poi_uuid"),
        F.array_sort(F.map_keys(F.col("_extra"))).alias("overflow_keys"),
        F.to_json(F.parse_json(F.to_json(F.col("_extra")))).alias("overflow"),
    )
    return rows


def tag_source_country(docs: DataFrame) -> DataFrame:
    """File country next to the address country, for strict-object lines."""
    return docs.select(
        "source_path",
        "pos",
        "country_tag",
        J.as_string(J.field(F.col("doc"), "$.AddressInfo.Country.ISOCode")).alias(
            "address_country"
        ),
    )


def kept_children_count(doc: Column) -> Column:
    """Number of elements of ``Connections`` that become connection rows,
    computed on the array without exploding it."""
    arr = J.as_array(J.field(doc, "$.Connections"))

    def kept(child):
        id_v = J.field(child, "$.ID")
        return (J.kind(child) == "object") & J.truthy(id_v) & J.integer_id(id_v).isNotNull()

    return F.coalesce(F.size(F.filter(arr, kept)), F.lit(0))


def document_without_tag(doc: Column) -> Column:
    """The document with any top-level ``country_code`` removed (VARIANT)."""
    kept = F.map_filter(J.as_object_map(doc), lambda k, _v: k != F.lit("country_code"))
    return F.parse_json(F.to_json(kept))
