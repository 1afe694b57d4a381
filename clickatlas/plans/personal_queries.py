"""Personal data: a profile of every person's clicks, and forgetting people on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickatlas.operators import erasure, profiles
from clickatlas.operators.joins import join_dimension
from clickatlas.plans.geography_queries import click_geonames_of
from clickatlas.plans.sql_fragments import CLICK_GEONAMES, time_sql
from clickatlas.session import work_dir
from clickatlas.sources import tables


def person_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every person's clicks on cookies that were theirs at the time: how many, from when to when, and the main country."""
    mappings = profiles.timed_mappings(tables.read_cookie_map(spark, root))
    clicks = tables.read_clicks(spark, root).select("cookie", "timestamp", "ip")
    mapped = join_dimension(clicks, mappings.select("cookie").distinct(), "cookie")
    owned = profiles.clicks_per_owner(click_geonames_of(spark, root, mapped), mappings)
    return profiles.profiles(tables.read_people(spark, root), owned, tables.read_locations(spark, root))


PERSON_PROFILES_SQL = f"""
WITH m AS (SELECT cookie, {time_sql('timestamp')} AS t, min(email) AS email FROM cookie_emails WHERE email IS NOT NULL GROUP BY ALL),
c AS (SELECT cookie, geoname_id, {time_sql('timestamp')} AS t FROM ({CLICK_GEONAMES})),
a AS (SELECT m.email, c.t, c.geoname_id FROM (SELECT * FROM c WHERE t IS NOT NULL) c
      ASOF JOIN (SELECT * FROM m WHERE t IS NOT NULL) m ON c.cookie = m.cookie AND c.t >= m.t),
n AS (SELECT email, count(*) AS clicks, min(t) AS first_click, max(t) AS last_click FROM a GROUP BY email),
l AS (SELECT DISTINCT geoname_id, country_iso_code AS code FROM geo_locations WHERE country_iso_code IS NOT NULL),
k AS (SELECT email, code, count(*) AS clicks FROM a JOIN l USING (geoname_id) GROUP BY ALL),
b AS (SELECT email, first(code ORDER BY clicks DESC, code) AS country FROM k GROUP BY email)
SELECT uuid, coalesce(clicks, 0) AS clicks, first_click, last_click, country
FROM people LEFT JOIN n USING (email) LEFT JOIN b USING (email)
"""


def erase_people(spark: SparkSession, root: str, out: str, emails: DataFrame | None = None) -> None:
    """Write clicks, people, cookie mappings and landed lines without the people of ``emails`` to the new folder ``out``.

    By default the emails are those of people who were removed from the people table
    before. The stored tables are only read, so after an interruption the job can run
    again into another folder. When the cleaned tables take their place, the
    mappings must come last: they alone tell which cookies are still to be forgotten.
    """
    people, cookie_map = (tables.read_table(spark, root, name) for name in ("people", "cookie_emails"))
    emails = erasure.orphaned_emails(cookie_map, people) if emails is None else emails.toDF("email")
    # Kept apart from the result, which must not name the forgotten.
    lists = work_dir(spark, "erasure")
    emails.write.parquet(f"{lists}/emails")
    emails = spark.read.schema("email string").parquet(f"{lists}/emails")
    erasure.cookies_of(cookie_map, emails).write.parquet(f"{lists}/cookies")
    cookies = spark.read.schema("cookie string").parquet(f"{lists}/cookies")
    cleaned = {
        "page_clicks": erasure.clear_clicks(tables.read_table(spark, root, "page_clicks"), cookies),
        "landed_lines": erasure.clear_lines(tables.read_table(spark, root, "landed_lines"), cookies),
        "people": erasure.without(people, emails, "email"),
        "cookie_emails": erasure.without(erasure.without(cookie_map, emails, "email"), cookies, "cookie"),
    }
    for name, table in cleaned.items():
        table.write.parquet(tables.table_path(out, name))


def personal_data_erasure(spark: SparkSession, root: str, out: str | None = None, emails: DataFrame | None = None) -> DataFrame:
    """Forget people, and return all clicks without the cookies and addresses that were theirs."""
    out = out or work_dir(spark, "erased")
    erase_people(spark, root, out, emails)
    return tables.read_clicks(spark, out)


PERSONAL_DATA_ERASURE_SQL = """
WITH e AS (SELECT email FROM cookie_emails WHERE email NOT IN (SELECT email FROM people WHERE email IS NOT NULL)),
f AS (SELECT DISTINCT cookie AS forgotten FROM cookie_emails WHERE email IN (SELECT email FROM e))
SELECT url, refererUrl, CASE WHEN forgotten IS NULL THEN cookie END AS cookie, timestamp,
       CASE WHEN forgotten IS NULL THEN ip END AS ip, landed_at
FROM page_clicks LEFT JOIN f ON cookie = forgotten
"""
