"""Linking clicks to people: cookie to email to person.

Both links are inner equi-joins with exact matching, so unmapped cookies drop
out and repeated mappings or shared emails multiply rows, as the audience
reports require. Counts are taken from clicks reduced to one row per cookie
first, which also takes the skew out of a crawler cookie holding a large
share of the clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickatlas.functions.text import birth_year
from clickatlas.operators.joins import join_dimension

PERSON_DETAILS = ("uuid", "firstName", "lastName", "birthDate", "gender", "deviceID")


def mappings(cookie_map: DataFrame) -> DataFrame:
    """The cookie map with its time renamed to mapped_at (clicks have a timestamp too)."""
    return cookie_map.select("cookie", "email", F.col("timestamp").alias("mapped_at"))


def identities(cookie_map: DataFrame, people: DataFrame) -> DataFrame:
    """Cookie, email, mapped_at and person details for every mapping that finds a person.

    An email may carry a large share of the mappings, so people join as a
    size-checked dimension with hot emails salted.
    """
    persons = people.select("email", *PERSON_DETAILS)
    return join_dimension(mappings(cookie_map), persons, "email", "inner").select(
        "cookie", "email", "mapped_at", *PERSON_DETAILS)


def click_emails(clicks: DataFrame, cookie_map: DataFrame) -> DataFrame:
    """Each click once per mapping row of its cookie, with email and mapped_at."""
    joined = join_dimension(clicks, mappings(cookie_map), "cookie", "inner")
    return joined.select(*clicks.columns, "email", "mapped_at")


def identified_clicks(clicks: DataFrame, cookie_map: DataFrame, people: DataFrame) -> DataFrame:
    """Each click once per (mapping, person) pair it links to."""
    joined = join_dimension(clicks, identities(cookie_map, people), "cookie", "inner")
    return joined.select(*clicks.columns, "email", "mapped_at", *PERSON_DETAILS)


def clicks_per_cookie(clicks: DataFrame) -> DataFrame:
    """Clicks per non-NULL cookie; partial aggregation absorbs hot cookies."""
    # A filter on the cookie would move below the decoding of the clicks and decode each of them twice.
    return clicks.groupBy("cookie").agg(F.count("cookie").alias("count")).where("count > 0")


def clicks_per_email(per_cookie: DataFrame, cookie_map: DataFrame) -> DataFrame:
    """Clicks per mapped email, one mapping row counting once per click of its cookie.

    Clicks come summed per cookie before the cookie join and are summed per email
    after it, so neither a hot cookie nor an email with many cookies reaches the
    next join as more than one row.
    """
    linked = per_cookie.join(cookie_map.select("cookie", "email"), "cookie")
    return linked.groupBy("email").agg(F.sum("count").alias("count"))


def audience_grain(clicks: DataFrame, cookie_map: DataFrame, people: DataFrame) -> DataFrame:
    """Identified click rows per (gender, year), from clicks counted per cookie, then per email."""
    return cookies_grain(clicks_per_cookie(clicks), cookie_map, people)


def cookies_grain(per_cookie: DataFrame, cookie_map: DataFrame, people: DataFrame) -> DataFrame:
    """Identified click rows per (gender, year), from the count of each cookie."""
    persons = people.select("email", "gender", birth_year("birthDate").alias("year"))
    linked = clicks_per_email(per_cookie, cookie_map).join(persons, "email")
    return linked.groupBy("gender", "year").agg(F.sum("count").cast("long").alias("count"))


def identified_rows(clicks: DataFrame, cookie_map: DataFrame, people: DataFrame) -> DataFrame:
    """One row with the number of identified click rows, as ``rows``.

    Each cookie's clicks times its links to people, a route apart from the
    reports, so that it can check them.
    """
    persons = people.groupBy("email").agg(F.count(F.lit(1)).alias("persons"))
    links = (cookie_map.groupBy("cookie", "email").agg(F.count(F.lit(1)).alias("mappings")).join(persons, "email")
             .groupBy("cookie").agg(F.sum(F.col("mappings") * F.col("persons")).alias("links")))
    return clicks_per_cookie(clicks).join(links, "cookie").agg(
        F.coalesce(F.sum(F.col("count") * F.col("links")), F.lit(0)).alias("rows"))


def counts_by(grain: DataFrame, name: str) -> DataFrame:
    return grain.groupBy(name).agg(F.sum("count").cast("long").alias("count"))


def audience_counts(grain: DataFrame) -> DataFrame:
    """Both reports in long form: (report, value, count), report 'gender' or 'year'."""
    gender = counts_by(grain, "gender").select(F.lit("gender").alias("report"), F.col("gender").alias("value"), "count")
    year = counts_by(grain, "year").select(F.lit("year").alias("report"), F.col("year").alias("value"), "count")
    return gender.unionByName(year)


def cookie_fanout(clicks: DataFrame, cookie_map: DataFrame) -> DataFrame:
    """Cookies with two or more mapping rows, their distinct emails and their clicks."""
    multi = (cookie_map.where(F.col("cookie").isNotNull()).groupBy("cookie")
             .agg(F.count(F.lit(1)).alias("mappings"), F.countDistinct("email").alias("emails"))
             .where(F.col("mappings") >= 2))
    clicks_of = clicks_per_cookie(clicks).join(multi.select("cookie"), "cookie", "left_semi")
    return (multi.join(clicks_of, "cookie", "left")
            .select("cookie", "mappings", "emails",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("clicks")))


def shared_emails(people: DataFrame) -> DataFrame:
    """Emails held by two or more people rows, with the distinct genders among them."""
    return (people.where(F.col("email").isNotNull()).groupBy("email")
            .agg(F.count(F.lit(1)).alias("people"), F.countDistinct("gender").alias("genders"))
            .where(F.col("people") >= 2))
