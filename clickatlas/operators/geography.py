"""Locating clicks: location join and click counts per continent, country and city.

Counting never joins click rows to locations. Clicks are first reduced to a
count per matched geoname_id, a table no larger than the location list, and
only that is joined to the locations. A location id listed several times
multiplies its clicks there exactly as the row-level join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickatlas.functions.labels import label_unknown
from clickatlas.operators.joins import join_dimension
from clickatlas.schemas import GEOGRAPHY_REPORTS

LOCATION_NAMES = ("continent_name", "country_iso_code", "city_name")


def location_names(locations: DataFrame) -> DataFrame:
    """The id and the three names the reports use."""
    return locations.select(F.col("geoname_id").cast("long").alias("geoname_id"), *LOCATION_NAMES)


def attach_locations(clicks: DataFrame, locations: DataFrame) -> DataFrame:
    """Left-join every click to each location row with its geoname_id.

    A repeated id multiplies the click; a NULL or unknown id keeps one row
    with NULL names.
    """
    joined = join_dimension(clicks, location_names(locations), "geoname_id", "left")
    return joined.select(*clicks.columns, *LOCATION_NAMES)


def geoname_counts(click_geonames: DataFrame) -> DataFrame:
    """Clicks per matched geoname_id, NULL (no location found) included."""
    return click_geonames.groupBy("geoname_id").count()


def location_grain_counts(id_counts: DataFrame, locations: DataFrame) -> DataFrame:
    """Located rows per (continent_name, country_iso_code, city_name) from clicks per id."""
    joined = id_counts.join(location_names(locations), "geoname_id", "left")
    return joined.groupBy(*LOCATION_NAMES).agg(F.sum("count").alias("count"))


def counts_by(grain: DataFrame, name: str) -> DataFrame:
    """Located rows per value of one name column, NULL its own group."""
    return grain.groupBy(name).agg(F.sum("count").cast("long").alias("count"))


def geography_counts(grain: DataFrame) -> DataFrame:
    """All three reports in long form: (report, name, count)."""
    parts = [counts_by(grain, column).select(F.lit(report).alias("report"), F.col(column).alias("name"), "count")
             for report, column in GEOGRAPHY_REPORTS.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def labelled_locations(locations: DataFrame) -> DataFrame:
    """Every location with 'Undefined' for a NULL or empty continent, country or city."""
    return locations.select("geoname_id", "locale_code",
                            *[label_unknown(c).alias(c) for c in LOCATION_NAMES])


def city_namesakes(locations: DataFrame) -> DataFrame:
    """City names found in more than one country, with their countries and location ids."""
    named = locations.where(F.col("city_name").isNotNull() & F.col("country_iso_code").isNotNull())
    return (named.groupBy("city_name")
            .agg(F.countDistinct("country_iso_code").alias("countries"),
                 F.countDistinct("geoname_id").alias("locations"))
            .where(F.col("countries") >= 2))


def ranked(report: DataFrame, key: str, n: int | None = 10) -> DataFrame:
    """A report by count, largest first, ties by key with NULL last; top n when n is given."""
    ordered = report.orderBy(F.desc("count"), F.asc_nulls_last(key))
    return ordered.limit(n) if n is not None else ordered
