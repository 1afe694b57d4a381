"""Visitors: the people behind cookies, how many of them come back, and where they click from.

A visitor is everything that cookie mappings connect. Cookies of one email are tied to
the smallest of them, so an email with many cookies costs one link for each, and the
links are then contracted until every cookie knows the smallest it can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickatlas.functions.text import birth_year, click_day
from clickatlas.operators.audience import clicks_per_cookie
from clickatlas.session import work_dir


def _kept(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder, so that plans stay short and no lost task changes it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every text in ``links`` the smallest text that it is connected with, as columns node and lowest.

    ``links`` has two text columns. NULL links nothing, and text is compared exactly, in
    binary order. In each round every node points at its smallest neighbour, pointers are
    followed to their end by doubling, and what a node points at stands for it in the
    remaining links. Two rounds take out at least half of the linked nodes, so long chains
    end soon.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = _kept(links.select(a.alias("a"), b.alias("b")).where("a <> b").distinct(), "visitor-links")
    found = _kept(links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
                  .withColumn("lowest", F.col("node")), "visitor-nodes")
    while not links.isEmpty():
        neighbours = links.union(links.select("b", "a"))
        pointers = _kept(neighbours.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                         .select("node", F.least("node", "near").alias("to")), "visitor-pointers")
        moved = True
        while moved:
            onward = pointers.select(F.col("node").alias("to"), F.col("to").alias("next"))
            followed = _kept(pointers.join(onward, "to").select(
                "node", F.col("next").alias("to"), (F.col("to") != F.col("next")).alias("moved")), "visitor-pointers")
            moved = not followed.where("moved").isEmpty()
            pointers = followed.select("node", "to")

        def follow(df: DataFrame, column: str) -> DataFrame:
            step = pointers.select(F.col("node").alias(column), "to")
            return df.join(step, column, "left").withColumn(column, F.coalesce("to", column)).drop("to")

        found = _kept(follow(found, "lowest").select("node", "lowest"), "visitor-nodes")
        links = _kept(follow(follow(links, "a"), "b").select("a", "b").where("a <> b").distinct(), "visitor-links")
    return found


def resolve_visitors(cookie_map: DataFrame, people: DataFrame, clicks: DataFrame) -> DataFrame:
    """One row per visitor: visitor (its smallest cookie), and its cookies, emails, people and clicks.

    A cookie and an email belong together when a mapping holds both. A cookie that is only
    mapped to a NULL email is a visitor of its own. Repeated mappings change nothing.
    """
    mapped = cookie_map.where("cookie is not null").select("cookie", "email").distinct()
    emails = mapped.where("email is not null").groupBy("email").agg(F.min("cookie").alias("first"))
    lowest = smallest_reachable(mapped.join(emails, "email").select("cookie", "first"))

    def visitor_of(df: DataFrame, cookie: str) -> DataFrame:
        return df.join(lowest.withColumnRenamed("node", cookie), cookie, "left").withColumn(
            "visitor", F.coalesce("lowest", cookie))

    none = F.lit(0).cast("long")
    cookies = mapped.select("cookie").distinct().join(clicks_per_cookie(clicks), "cookie", "left")
    persons = people.where("email is not null").groupBy("email").agg(F.count(F.lit(1)).alias("people"))
    parts = visitor_of(cookies, "cookie").select(
        "visitor", F.lit(1).alias("cookies"), none.alias("emails"), none.alias("people"), F.coalesce("count", none).alias("clicks"))
    parts = parts.union(visitor_of(emails.join(persons, "email", "left"), "first").select(
        "visitor", none, F.lit(1), F.coalesce("people", none), none))
    return parts.groupBy("visitor").agg(*(F.sum(c).cast("long").alias(c) for c in ("cookies", "emails", "people", "clicks")))


def retention(clicks: DataFrame) -> DataFrame:
    """Cookies of each cohort that are active again: cohort, months_later and cookies.

    A cookie's cohort is the month of its earliest click day. Clicks without a cookie or
    without a valid day do not count. Each cookie is reduced to its set of active months
    before anything is shuffled, so a crawler is no larger than any other cookie.
    """
    day = click_day("timestamp")
    months = (clicks.select("cookie", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
              .where("cookie is not null and month is not null")
              .groupBy("cookie").agg(F.collect_set("month").alias("months")))
    active = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counted = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(
        F.count(F.lit(1)).alias("cookies"))
    return counted.select(F.expr("make_date(cast(first div 12 as int), first % 12 + 1, 1)").alias("cohort"), "months_later",
                          "cookies")


def audience_by_country(click_geonames: DataFrame, locations: DataFrame, cookie_map: DataFrame, people: DataFrame) -> DataFrame:
    """Joined rows per (country_iso_code, gender, year): every location of a click beside every person behind it.

    The rows themselves are never made. Clicks are counted per cookie and location id; a
    location id stands for as many rows as it has locations, a cookie for as many as its
    mappings find people, and the counts multiply.
    """
    per_id = click_geonames.where("cookie is not null").groupBy("cookie", "geoname_id").count()
    listed = locations.groupBy(F.col("geoname_id").cast("long").alias("geoname_id"), "country_iso_code").agg(
        F.count(F.lit(1)).alias("locations"))
    per_country = (per_id.join(listed, "geoname_id", "left")
                   .groupBy("cookie", "country_iso_code").agg(F.sum(F.col("count") * F.coalesce("locations", F.lit(1))).alias("rows")))
    persons = people.groupBy("email", "gender", birth_year("birthDate").alias("year")).agg(F.count(F.lit(1)).alias("persons"))
    mapped = cookie_map.groupBy("cookie", "email").agg(F.count(F.lit(1)).alias("mappings"))
    behind = (mapped.join(persons, "email").groupBy("cookie", "gender", "year")
              .agg(F.sum(F.col("mappings") * F.col("persons")).alias("links")))
    return (per_country.join(behind, "cookie").groupBy("country_iso_code", "gender", "year")
            .agg(F.sum(F.col("rows") * F.col("links")).cast("long").alias("count")))
