"""Read-side operators over the stored site and connection tables.

These are the frames behind the map page: views, title and locale lookups,
per-site connection counts and nesting. Lookups for many requests at once are
joins against the whole request table, never driver-side loops. Every
"first" pick is the lowest ``poi_uuid`` in binary string order, computed as a
grouped ``min`` (partially aggregated before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SITE_VIEW = ["poi_uuid", "title", "country", "latitude", "longitude"]
CONNECTION_VIEW = [
    "id",
    "poi_uuid",
    "connection_id",
    "connection_type",
    "power_kw",
    "voltage",
    "amperage",
]


def pois_by_country(pois: DataFrame, country: str | None) -> DataFrame:
    """Sites whose ``country_code`` equals ``country`` exactly (NULL matches NULL).

    Written as a plain equality (or IS NULL) so the filter reaches the scan.
    """
    if country is None:
        return pois.where(F.col("country_code").isNull())
    return pois.where(F.col("country_code") == F.lit(country))


def pois_view(pois: DataFrame) -> DataFrame:
    return pois.select("poi_uuid", "title", F.col("country_code").alias("country"), "latitude", "longitude")


def connections_view(connections: DataFrame) -> DataFrame:
    return connections.select(*CONNECTION_VIEW)


def poi_titles(pois: DataFrame) -> DataFrame:
    return pois.select("title")


def pois_with_connections(pois: DataFrame, connections: DataFrame) -> DataFrame:
    """Sites with at least one connection, each once (a semi join, not inner)."""
    return pois.join(connections.select("poi_uuid"), "poi_uuid", "left_semi").select(
        "poi_uuid", "country_code", "title", "latitude", "longitude"
    )


def connection_counts(pois: DataFrame, connections: DataFrame) -> DataFrame:
    """Connections per site, zero included."""
    counts = connections.groupBy("poi_uuid").agg(F.count(F.lit(1)).alias("n_connections"))
    return pois.select("poi_uuid").join(counts, "poi_uuid", "left").select(
        "poi_uuid", F.coalesce("n_connections", F.lit(0)).cast("bigint").alias("n_connections")
    )


def connections_of_pois(connections: DataFrame, selected: DataFrame) -> DataFrame:
    """Connection rows of the sites in ``selected`` (a frame with ``poi_uuid``)."""
    return connections.join(selected.select("poi_uuid").distinct(), "poi_uuid", "left_semi").select(
        *CONNECTION_VIEW
    )


def poi_with_children(pois: DataFrame, connections: DataFrame) -> DataFrame:
    """Each site with the array of its connections ordered by id (empty if none).

    The array is a site's own document content, so its size is that of one
    site's connections; it is built after a shuffle on ``poi_uuid``.
    """
    child = F.struct("id", "connection_id", "connection_type", "power_kw", "voltage", "amperage")
    nested = connections.groupBy("poi_uuid").agg(F.array_sort(F.collect_list(child)).alias("connections"))
    empty = F.array().cast(
        "array<struct<id:bigint,connection_id:bigint,connection_type:string,"
        "power_kw:double,voltage:int,amperage:int>>"
    )
    return pois.select("poi_uuid", "title", "country_code").join(nested, "poi_uuid", "left").select(
        "poi_uuid", "title", "country_code", F.coalesce("connections", empty).alias("connections")
    )


def map_points(pois: DataFrame) -> DataFrame:
    """Longitude-first position and a two-line label per site."""
    label = F.concat(
        F.coalesce("title", F.lit("")), F.lit("\nCountry: "), F.coalesce("country_code", F.lit(""))
    )
    return pois.select(
        "poi_uuid", F.array(F.col("longitude"), F.col("latitude")).alias("position"), label.alias("label")
    )


def titles_to_sites(pois: DataFrame, titles: DataFrame) -> DataFrame:
    """Per distinct non-null title of ``titles``: the lowest poi_uuid with
    exactly that title. Titles no site has give no row."""
    wanted = titles.where(F.col("title").isNotNull()).select("title").distinct()
    lowest = pois.where(F.col("title").isNotNull()).groupBy("title").agg(F.min("poi_uuid").alias("poi_uuid"))
    return lowest.join(wanted, "title", "left_semi")


def locale_country(locale):
    """Country part of a locale: text after the last '_', the whole locale
    without one, NULL for NULL or empty."""
    return F.when(
        locale.isNotNull() & (locale != ""), F.substring_index(locale, "_", -1)
    )


def default_pois(pois: DataFrame, locales: DataFrame) -> DataFrame:
    """Per distinct locale (NULL included): the lowest site of its country,
    else the lowest site overall (``matched`` false)."""
    loc = locales.select("locale").distinct().withColumn("locale_country", locale_country(F.col("locale")))
    per_country = pois.where(F.col("country_code").isNotNull()).groupBy("country_code").agg(
        F.min("poi_uuid").alias("country_first")
    )
    overall = pois.select(F.min("poi_uuid")).scalar()
    joined = loc.join(per_country, loc.locale_country == per_country.country_code, "left")
    return joined.select(
        "locale",
        "locale_country",
        F.coalesce("country_first", overall).alias("poi_uuid"),
        F.col("country_first").isNotNull().alias("matched"),
    ).where(F.col("poi_uuid").isNotNull())


def resolve_requests(pois: DataFrame, connections: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: the site picked by exact title, or by locale when the
    title is NULL, with its view columns and connection count."""
    by_title = titles_to_sites(pois, requests).withColumnRenamed("poi_uuid", "title_uuid")
    by_locale = default_pois(pois, requests).select("locale", F.col("poi_uuid").alias("locale_uuid"))
    req = requests.select("request_id", F.col("title").alias("req_title"), "locale")
    picked = (
        req.join(by_title, req.req_title == by_title.title, "left")
        .join(by_locale, req.locale.eqNullSafe(by_locale.locale), "left")
        .select(
            "request_id",
            F.when(F.col("req_title").isNotNull(), F.col("title_uuid"))
            .otherwise(F.col("locale_uuid"))
            .alias("poi_uuid"),
        )
    )
    counts = connection_counts(pois, connections)
    site = pois_view(pois).join(counts, "poi_uuid")
    return picked.join(site, "poi_uuid", "left").select(
        "request_id", "poi_uuid", "title", "country", "latitude", "longitude", "n_connections"
    )


def connections_with_site(pois: DataFrame, connections: DataFrame) -> DataFrame:
    """Each connection with its site's title and country (child to parent);
    connections whose site is missing are left out (an inner join)."""
    return connections.select(*CONNECTION_VIEW).join(
        pois.select("poi_uuid", "title", F.col("country_code").alias("country")), "poi_uuid"
    )
