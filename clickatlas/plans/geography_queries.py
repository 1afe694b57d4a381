"""Geography queries: address numbers, blocks, the longest-prefix match and location counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickatlas.functions.ipv4 import ip_number
from clickatlas.operators import audits, geography
from clickatlas.operators.blocks import block_validation as validate_blocks
from clickatlas.operators.blocks import usable_blocks as parse_usable_blocks
from clickatlas.operators.prefix_join import longest_prefix_join
from clickatlas.plans.sql_fragments import (CLICK_GEONAMES, LANDED_CLICKS, LOCATED_CLICKS, PARSED_BLOCKS,
                                            USABLE_BLOCKS, geography_counts_sql, ip_sql)
from clickatlas.schemas import GEOGRAPHY_REPORTS
from clickatlas.sources import tables
from clickatlas.sources.json_lines import decode_lenient


def ip_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each click's address text and its unsigned 32-bit number."""
    return tables.read_clicks(spark, root).select("ip", ip_number("ip").alias("ip_number"))


IP_NUMBERS_SQL = f"SELECT ip, {ip_sql('ip')} AS ip_number FROM page_clicks"


def usable_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The block list as (net, plen, geoname_id), usable blocks only."""
    return parse_usable_blocks(tables.read_blocks(spark, root))


USABLE_BLOCKS_SQL = USABLE_BLOCKS


def block_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every block row with its status."""
    return validate_blocks(tables.read_blocks(spark, root))


BLOCK_VALIDATION_SQL = (
    "WITH p AS (" + PARSED_BLOCKS + "), s AS (SELECT *, CASE WHEN net IS NULL THEN 'bad_address' "
    "WHEN plen IS NULL THEN 'bad_length' "
    "WHEN net % (CAST(1 AS BIGINT) << (32 - plen)) <> 0 THEN 'host_bits' "
    "WHEN geoname_id IS NULL THEN 'no_id' END AS base FROM p) "
    "SELECT network, geoname_id, coalesce(base, CASE WHEN geoname_id > "
    "min(CASE WHEN base IS NULL THEN geoname_id END) OVER (PARTITION BY net, plen) THEN 'shadowed' END, "
    "'usable') AS status FROM s"
)


def click_geonames_of(spark: SparkSession, root: str, clicks: DataFrame | None = None) -> DataFrame:
    clicks = tables.read_clicks(spark, root) if clicks is None else clicks
    blocks = parse_usable_blocks(tables.read_blocks(spark, root))
    return longest_prefix_join(clicks, blocks)


def click_geonames(spark: SparkSession, root: str) -> DataFrame:
    """Every click with the geoname_id of its most specific usable block."""
    return click_geonames_of(spark, root)


CLICK_GEONAMES_SQL = (
    "SELECT url, refererUrl, cookie, timestamp, ip, landed_at, geoname_id FROM (" + CLICK_GEONAMES + ")"
)


def located_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Every click with continent, country and city names of its location rows."""
    geo = click_geonames_of(spark, root)
    return geography.attach_locations(geo, tables.read_locations(spark, root))


LOCATED_CLICKS_SQL = LOCATED_CLICKS


def _id_counts(spark: SparkSession, root: str, clicks: DataFrame | None = None) -> DataFrame:
    return geography.geoname_counts(click_geonames_of(spark, root, clicks))


def _report(spark: SparkSession, root: str, name: str) -> DataFrame:
    id_counts = _id_counts(spark, root)
    joined = id_counts.join(geography.location_names(tables.read_locations(spark, root)), "geoname_id", "left")
    return geography.counts_by(joined, name)


def continent_counts(spark: SparkSession, root: str) -> DataFrame:
    """Located clicks per continent, the unlocated group included."""
    return _report(spark, root, "continent_name")


def country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Located clicks per country, the unlocated group included."""
    return _report(spark, root, "country_iso_code")


def city_counts(spark: SparkSession, root: str) -> DataFrame:
    """Located clicks per city name, the unlocated group included."""
    return _report(spark, root, "city_name")


def _count_sql(name: str) -> str:
    return f"SELECT {name}, count(*) AS count FROM ({LOCATED_CLICKS}) GROUP BY {name}"


CONTINENT_COUNTS_SQL = _count_sql("continent_name")
COUNTRY_COUNTS_SQL = _count_sql("country_iso_code")
CITY_COUNTS_SQL = _count_sql("city_name")


def ranked_countries(spark: SparkSession, root: str) -> DataFrame:
    """The ten countries with most located clicks, ties by code with NULL last."""
    return geography.ranked(country_counts(spark, root), "country_iso_code", 10)


RANKED_COUNTRIES_SQL = COUNTRY_COUNTS_SQL + " ORDER BY count DESC, country_iso_code ASC NULLS LAST LIMIT 10"


def labelled_locations(spark: SparkSession, root: str) -> DataFrame:
    """Every location with printable names."""
    return geography.labelled_locations(tables.read_locations(spark, root))


LABELLED_LOCATIONS_SQL = (
    "SELECT geoname_id, locale_code, coalesce(nullif(continent_name, ''), 'Undefined') AS continent_name, "
    "coalesce(nullif(country_iso_code, ''), 'Undefined') AS country_iso_code, "
    "coalesce(nullif(city_name, ''), 'Undefined') AS city_name FROM geo_locations"
)


def city_namesakes(spark: SparkSession, root: str) -> DataFrame:
    """City names used in more than one country."""
    return geography.city_namesakes(tables.read_locations(spark, root))


CITY_NAMESAKES_SQL = (
    "SELECT city_name, count(DISTINCT country_iso_code) AS countries, count(DISTINCT geoname_id) AS locations "
    "FROM geo_locations WHERE city_name IS NOT NULL AND country_iso_code IS NOT NULL "
    "GROUP BY city_name HAVING count(DISTINCT country_iso_code) >= 2"
)


def join_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after the location join; ok is false when ids repeat."""
    return audits.join_audit(_id_counts(spark, root), tables.read_locations(spark, root))


JOIN_AUDIT_SQL = (
    f"SELECT b AS rows_before, a AS rows_after, a = b AS ok FROM (SELECT (SELECT count(*) FROM page_clicks) AS b, "
    f"(SELECT count(*) FROM ({LOCATED_CLICKS})) AS a)"
)


def location_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Repeated location ids and the extra click rows they create."""
    return audits.location_fanout(_id_counts(spark, root), tables.read_locations(spark, root))


LOCATION_FANOUT_SQL = (
    "WITH r AS (SELECT geoname_id, count(*) AS rows FROM geo_locations GROUP BY geoname_id HAVING count(*) >= 2), "
    f"g AS (SELECT geoname_id, count(*) AS clicks FROM ({CLICK_GEONAMES}) GROUP BY geoname_id) "
    "SELECT r.geoname_id, r.rows, coalesce(g.clicks, 0) AS clicks, coalesce(g.clicks, 0) * (r.rows - 1) "
    "AS extra_rows FROM r LEFT JOIN g USING (geoname_id)"
)


def ip_lookup_misses(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per lookup outcome."""
    clicks = tables.read_clicks(spark, root)
    geo = click_geonames_of(spark, root, clicks.withColumn("_valid", ip_number("ip").isNotNull()))
    return audits.lookup_status(geo, "_valid", tables.read_locations(spark, root))


IP_LOOKUP_MISSES_SQL = (
    f"SELECT CASE WHEN n IS NULL THEN 'invalid_address' WHEN geoname_id IS NULL THEN 'no_block' "
    "WHEN geoname_id NOT IN (SELECT geoname_id FROM geo_locations) THEN 'no_location' ELSE 'located' END "
    f"AS status, count(*) AS clicks FROM ({CLICK_GEONAMES}) GROUP BY status"
)


def geography_counts_of(spark: SparkSession, root: str, clicks: DataFrame) -> DataFrame:
    """(report, name, count) for continent, country and city from the given clicks."""
    grain = geography.location_grain_counts(_id_counts(spark, root, clicks), tables.read_locations(spark, root))
    return geography.geography_counts(grain)


def landed_geography_counts(spark: SparkSession, root: str) -> DataFrame:
    """The three geography reports from clicks decoded from the landed JSON lines."""
    clicks = decode_lenient(tables.read_landed_lines(spark, root))
    return geography_counts_of(spark, root, clicks)


GEOGRAPHY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{report}' AS report, {name} AS name, count(*) AS count FROM ({LOCATED_CLICKS}) GROUP BY {name}"
    for report, name in GEOGRAPHY_REPORTS.items()
)

LANDED_GEOGRAPHY_COUNTS_SQL = geography_counts_sql(LANDED_CLICKS)
