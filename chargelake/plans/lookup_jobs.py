"""Map-page and reporting jobs over the stored tables.

Each job takes the session and the folder holding the tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.operators import lookups as L
from chargelake.operators import reports as R
from chargelake.sources.tables import read_table, scan_connections, scan_pois

# The title picked on the page in connections_of_poi: the feed's shared title.
SHARED_TITLE = "Voltaro Supercharge Hub"


def pois_by_country(spark: SparkSession, base: str, country: str | None = "DE") -> DataFrame:
    """Stored sites of one country, matched exactly (default DE)."""
    return L.pois_by_country(scan_pois(spark, base), country)


def pois_view(spark: SparkSession, base: str) -> DataFrame:
    """Every stored site with its country column renamed, for the map."""
    return L.pois_view(scan_pois(spark, base))


def connections_view(spark: SparkSession, base: str) -> DataFrame:
    """Every stored connection without its JSON, timestamps and digest."""
    return L.connections_view(scan_connections(spark, base))


def poi_titles(spark: SparkSession, base: str) -> DataFrame:
    """The title of every stored site, duplicates and NULLs kept."""
    return L.poi_titles(scan_pois(spark, base))


def poi_detail(spark: SparkSession, base: str) -> DataFrame:
    """Sites whose exact title some map request picked, each once."""
    titles = read_table(spark, base, "map_requests").where(F.col("title").isNotNull()).select("title").distinct()
    pois = scan_pois(spark, base)
    return L.pois_view(pois.join(titles, "title", "left_semi"))


def map_points(spark: SparkSession, base: str) -> DataFrame:
    """A longitude-first position and a two-line label per stored site."""
    return L.map_points(scan_pois(spark, base))


def pois_with_connections(spark: SparkSession, base: str) -> DataFrame:
    """Stored sites with at least one stored connection, each once."""
    return L.pois_with_connections(scan_pois(spark, base), scan_connections(spark, base))


def connections_of_poi(spark: SparkSession, base: str, title: str = SHARED_TITLE) -> DataFrame:
    """Connection rows of the sites with the given exact title."""
    selected = scan_pois(spark, base).where(F.col("title") == F.lit(title))
    return L.connections_of_pois(scan_connections(spark, base), selected)


def poi_with_children(spark: SparkSession, base: str) -> DataFrame:
    """Each stored site with its connections nested, ordered by id."""
    return L.poi_with_children(scan_pois(spark, base), scan_connections(spark, base))


def connections_with_site(spark: SparkSession, base: str) -> DataFrame:
    """Each stored connection with its site's title and country."""
    return L.connections_with_site(scan_pois(spark, base), scan_connections(spark, base))


def connection_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of stored connections of every stored site, zero included."""
    return L.connection_counts(scan_pois(spark, base), scan_connections(spark, base))


def default_poi_by_locale(spark: SparkSession, base: str) -> DataFrame:
    """Per viewer locale, the site the map opens on."""
    return L.default_pois(scan_pois(spark, base), read_table(spark, base, "map_requests"))


def poi_by_title(spark: SparkSession, base: str) -> DataFrame:
    """Per picked title, the lowest site UUID with exactly that title."""
    return L.titles_to_sites(scan_pois(spark, base), read_table(spark, base, "map_requests")).select(
        "title", "poi_uuid"
    )


def resolve_map_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every map lookup served: the chosen site, its details and connection count."""
    return L.resolve_requests(
        scan_pois(spark, base), scan_connections(spark, base), read_table(spark, base, "map_requests")
    )


def country_charging_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per stored country: sites, sites with connections, connections, power, fast connections."""
    return R.country_charging_summary(scan_pois(spark, base), scan_connections(spark, base))


def power_by_connection_type(spark: SparkSession, base: str) -> DataFrame:
    """Power statistics per connection type, with an exact median."""
    return R.power_by_connection_type(scan_connections(spark, base))


def grid_cell_density(spark: SparkSession, base: str) -> DataFrame:
    """Per one-degree cell: stored sites, their connections and total power."""
    return R.grid_cell_density(scan_pois(spark, base), scan_connections(spark, base))


def title_search_index(spark: SparkSession, base: str) -> DataFrame:
    """Stored titles keyed without case, Unicode form or spacing, with their sites."""
    return R.title_search_index(scan_pois(spark, base))


# Reference SQL for the jobs above, over the stored tables registered as views
# under their table names (used by the tests with an embedded SQL engine).

POIS_BY_COUNTRY_SQL = "SELECT * FROM stored_pois WHERE country_code = 'DE'"

POIS_VIEW_SQL = (
    "SELECT poi_uuid, title, country_code AS country, latitude, longitude FROM stored_pois"
)

CONNECTIONS_VIEW_SQL = (
    "SELECT id, poi_uuid, connection_id, connection_type, power_kw, voltage, amperage "
    "FROM stored_connections"
)

POI_TITLES_SQL = "SELECT title FROM stored_pois"

POI_DETAIL_SQL = (
    "SELECT poi_uuid, title, country_code AS country, latitude, longitude FROM stored_pois p "
    "WHERE EXISTS (SELECT 1 FROM map_requests r WHERE r.title = p.title)"
)

POIS_WITH_CONNECTIONS_SQL = (
    "SELECT poi_uuid, country_code, title, latitude, longitude FROM stored_pois p "
    "WHERE EXISTS (SELECT 1 FROM stored_connections c WHERE c.poi_uuid = p.poi_uuid)"
)

CONNECTIONS_OF_POI_SQL = (
    "SELECT id, poi_uuid, connection_id, connection_type, power_kw, voltage, amperage "
    "FROM stored_connections WHERE poi_uuid IN "
    "(SELECT poi_uuid FROM stored_pois WHERE title = 'Voltaro Supercharge Hub')"
)

CONNECTIONS_WITH_SITE_SQL = (
    "SELECT c.poi_uuid, c.id, c.connection_id, c.connection_type, c.power_kw, c.voltage, c.amperage, "
    "p.title, p.country_code AS country FROM stored_connections c JOIN stored_pois p ON p.poi_uuid = c.poi_uuid"
)

CONNECTION_COUNTS_SQL = (
    "SELECT p.poi_uuid, COUNT(c.id) AS n_connections FROM stored_pois p "
    "LEFT JOIN stored_connections c ON c.poi_uuid = p.poi_uuid GROUP BY p.poi_uuid"
)

POI_BY_TITLE_SQL = (
    "SELECT title, MIN(poi_uuid) AS poi_uuid FROM stored_pois "
    "WHERE title IN (SELECT title FROM map_requests WHERE title IS NOT NULL) GROUP BY title"
)

DEFAULT_POI_BY_LOCALE_SQL = """
WITH loc AS (
  SELECT DISTINCT locale,
         CASE WHEN locale IS NULL OR locale = '' THEN NULL
              ELSE regexp_extract(locale, '([^_]*)$', 1) END AS locale_country
  FROM map_requests),
firsts AS (SELECT country_code, MIN(poi_uuid) AS first_uuid FROM stored_pois GROUP BY country_code)
SELECT l.locale, l.locale_country,
       COALESCE(f.first_uuid, (SELECT MIN(poi_uuid) FROM stored_pois)) AS poi_uuid,
       f.first_uuid IS NOT NULL AS matched
FROM loc l LEFT JOIN firsts f ON f.country_code = l.locale_country
"""

RESOLVE_MAP_REQUESTS_SQL = """
WITH by_title AS (SELECT title, MIN(poi_uuid) AS poi_uuid FROM stored_pois GROUP BY title),
loc AS (
  SELECT DISTINCT locale,
         CASE WHEN locale IS NULL OR locale = '' THEN NULL
              ELSE regexp_extract(locale, '([^_]*)$', 1) END AS locale_country
  FROM map_requests),
firsts AS (SELECT country_code, MIN(poi_uuid) AS first_uuid FROM stored_pois GROUP BY country_code),
by_locale AS (
  SELECT l.locale, COALESCE(f.first_uuid, (SELECT MIN(poi_uuid) FROM stored_pois)) AS poi_uuid
  FROM loc l LEFT JOIN firsts f ON f.country_code = l.locale_country),
picked AS (
  SELECT r.request_id,
         CASE WHEN r.title IS NOT NULL THEN t.poi_uuid ELSE b.poi_uuid END AS poi_uuid
  FROM map_requests r
  LEFT JOIN by_title t ON t.title = r.title
  LEFT JOIN by_locale b ON b.locale IS NOT DISTINCT FROM r.locale),
counts AS (SELECT poi_uuid, COUNT(*) AS n FROM stored_connections GROUP BY poi_uuid)
SELECT k.request_id, p.poi_uuid, p.title, p.country_code AS country, p.latitude, p.longitude,
       CASE WHEN p.poi_uuid IS NULL THEN NULL ELSE COALESCE(c.n, 0) END AS n_connections
FROM picked k LEFT JOIN stored_pois p ON p.poi_uuid = k.poi_uuid
LEFT JOIN counts c ON c.poi_uuid = p.poi_uuid
"""

COUNTRY_CHARGING_SUMMARY_SQL = """
WITH per_site AS (
  SELECT poi_uuid, COUNT(*) AS n, SUM(power_kw) AS kw, MAX(power_kw) AS mx,
         COUNT(*) FILTER (WHERE power_kw >= 50) AS fast
  FROM stored_connections GROUP BY poi_uuid)
SELECT p.country_code, COUNT(*) AS n_sites, COUNT(s.poi_uuid) AS n_sites_with_connections,
       COALESCE(SUM(s.n), 0) AS n_connections, COALESCE(SUM(s.kw), 0.0) AS total_kw,
       MAX(s.mx) AS max_kw, COALESCE(SUM(s.fast), 0) AS n_fast
FROM stored_pois p LEFT JOIN per_site s ON s.poi_uuid = p.poi_uuid GROUP BY p.country_code
"""

POWER_BY_CONNECTION_TYPE_SQL = """
SELECT connection_type, COUNT(*) AS n_connections, COUNT(power_kw) AS n_with_power,
       AVG(power_kw) AS avg_kw, MIN(power_kw) AS min_kw, MAX(power_kw) AS max_kw,
       MEDIAN(power_kw) AS median_kw
FROM stored_connections GROUP BY connection_type
"""

GRID_CELL_DENSITY_SQL = """
WITH sites AS (
  SELECT poi_uuid, CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon
  FROM stored_pois WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT s.cell_lat, s.cell_lon, COUNT(DISTINCT s.poi_uuid) AS n_sites, COUNT(c.id) AS n_connections,
       COALESCE(SUM(c.power_kw), 0.0) AS total_kw
FROM sites s LEFT JOIN stored_connections c ON c.poi_uuid = s.poi_uuid
GROUP BY s.cell_lat, s.cell_lon
"""
