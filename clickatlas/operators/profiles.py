"""Profiles of people: the clicks on cookies that were theirs at the time.

A cookie can change hands, so each click goes to the email that its cookie was last
mapped to. Clicks and mappings are put in order of time together, within short slots; the
last mapping of earlier slots is carried over. So a crawler cookie is never sorted as a
whole, and a cookie with many mappings does not multiply its clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickatlas.functions.records import epoch_millis
from clickatlas.functions.text import click_time
from clickatlas.operators.joins import join_dimension
from clickatlas.session import work_dir

# Clicks and mappings of a cookie within this time are put in order by one task.
SLOT_MINUTES = 60


def timed_mappings(cookie_map: DataFrame) -> DataFrame:
    """Cookie, time and email of every mapping with a valid time and an email; the smallest email at equal times."""
    timed = cookie_map.select("cookie", click_time("timestamp").alias("time"), "email")
    return timed.where("cookie is not null and time is not null and email is not null").groupBy("cookie", "time").agg(
        F.min("email").alias("email"))


def clicks_per_owner(click_geonames: DataFrame, mappings: DataFrame) -> DataFrame:
    """Clicks per email and location id: email, geoname_id, clicks, first_click and last_click.

    ``mappings`` comes from :func:`timed_mappings`. Clicks before the first mapping of their
    cookie, and those without a cookie or a valid time, belong to nobody.
    """
    clicks = (click_geonames.select("cookie", click_time("timestamp").alias("time"), "geoname_id")
              .where("cookie is not null and time is not null"))
    events = clicks.unionByName(mappings, allowMissingColumns=True).withColumn(
        "slot", F.floor(epoch_millis("time") / (SLOT_MINUTES * 60_000)))
    # Dealt out once for both uses below, which share that shuffle as long as they read the same columns.
    # By range and with NULL first, so that a mapping, which has no location id, also counts for clicks at its very time.
    within = (Window.partitionBy("cookie", "slot").orderBy("time", F.asc_nulls_first("geoname_id"))
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    events = events.repartition("cookie", "slot").withColumn("owner", F.last("email", ignorenulls=True).over(within))

    earlier = Window.partitionBy("cookie").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = events.groupBy("cookie", "slot").agg(F.max_by("owner", "time").alias("latest"))
    slots = slots.select("cookie", "slot", F.last("latest", ignorenulls=True).over(earlier).alias("before"))
    return (events.where("email is null").join(slots.where("before is not null"), ["cookie", "slot"], "left")
            .select(F.coalesce("owner", "before").alias("email"), "geoname_id", "time").where("email is not null")
            .groupBy("email", "geoname_id").agg(F.count(F.lit(1)).alias("clicks"), F.min("time").alias("first_click"),
                                                F.max("time").alias("last_click")))


def profiles(people: DataFrame, owned: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per person: uuid, clicks, first_click, last_click and country.

    ``owned`` comes from :func:`clicks_per_owner`. Everyone with an email gets all its clicks.
    country is the one with most of them, the smallest code of several; a location id
    listed with several countries counts for each.
    """
    listed = Window.partitionBy("geoname_id").orderBy("country_iso_code")
    countries = locations.where("country_iso_code is not null").select(
        F.col("geoname_id").cast("long").alias("geoname_id"), "country_iso_code").distinct().withColumn(
        "repeats", F.row_number().over(listed) > 1)
    # The totals leave out the repeats of a location id, so one pass gives them together with the country.
    once = F.when(F.col("repeats"), 0).otherwise(F.col("clicks"))
    by_country = join_dimension(owned, countries, "geoname_id", "left").groupBy("email", "country_iso_code").agg(
        F.sum(once).alias("total"), F.sum("clicks").alias("clicks"), F.min("first_click").alias("first_click"),
        F.max("last_click").alias("last_click"))
    most = F.min(F.when(F.col("country_iso_code").isNotNull(), F.struct(-F.col("clicks"), "country_iso_code")))
    found = by_country.groupBy("email").agg(
        F.sum("total").alias("clicks"), F.min("first_click").alias("first_click"), F.max("last_click").alias("last_click"),
        most["country_iso_code"].alias("country"))
    # Written once, because the join reads it twice: to measure it and to join it.
    path = work_dir(found.sparkSession, "profiles")
    found.write.parquet(path)
    found = found.sparkSession.read.schema(found.schema).parquet(path)
    return join_dimension(people.select("uuid", "email"), found, "email", "left").select(
        "uuid", F.coalesce("clicks", F.lit(0).cast("long")).alias("clicks"), "first_click", "last_click", "country")
