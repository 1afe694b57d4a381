"""Audience queries: clicks linked to people through cookie and email."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickatlas.operators import audience
from clickatlas.operators.audits import paired_totals
from clickatlas.plans.sql_fragments import IDENTIFIED_CLICKS
from clickatlas.sources import tables


def _inputs(spark: SparkSession, root: str):
    return (tables.read_clicks(spark, root), tables.read_cookie_map(spark, root), tables.read_people(spark, root))


def click_emails(spark: SparkSession, root: str) -> DataFrame:
    """Each click once per mapping row of its cookie."""
    clicks, cookie_map, _ = _inputs(spark, root)
    return audience.click_emails(clicks, cookie_map)


CLICK_EMAILS_SQL = (
    "SELECT c.*, m.email, m.timestamp AS mapped_at FROM page_clicks c JOIN cookie_emails m ON c.cookie = m.cookie"
)


def identified_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Each click once per mapping and person it links to."""
    return audience.identified_clicks(*_inputs(spark, root))


IDENTIFIED_CLICKS_SQL = IDENTIFIED_CLICKS


def gender_counts(spark: SparkSession, root: str) -> DataFrame:
    """Identified click rows per stored gender value."""
    return audience.counts_by(audience.audience_grain(*_inputs(spark, root)), "gender")


GENDER_COUNTS_SQL = f"SELECT gender, count(*) AS count FROM ({IDENTIFIED_CLICKS}) GROUP BY gender"


def birth_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Identified click rows per birth year (first four characters of the birth date)."""
    return audience.counts_by(audience.audience_grain(*_inputs(spark, root)), "year")


BIRTH_YEAR_COUNTS_SQL = (
    f"SELECT substr(birthDate, 1, 4) AS year, count(*) AS count FROM ({IDENTIFIED_CLICKS}) GROUP BY year"
)


def audience_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Whether the gender report accounts for every identified click row.

    detail_rows multiplies each cookie's clicks by its links to people;
    report_total sums the gender report.
    """
    report = gender_counts(spark, root).agg(F.sum("count"))
    return paired_totals(audience.identified_rows(*_inputs(spark, root)), report, "detail_rows", "report_total")


AUDIENCE_RECONCILE_SQL = (
    f"SELECT d AS detail_rows, r AS report_total, d = r AS ok FROM (SELECT (SELECT count(*) FROM ({IDENTIFIED_CLICKS})) "
    f"AS d, (SELECT coalesce(sum(count), 0) FROM ({GENDER_COUNTS_SQL})) AS r)"
)


def cookie_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Cookies whose several mapping rows multiply their clicks."""
    clicks, cookie_map, _ = _inputs(spark, root)
    return audience.cookie_fanout(clicks, cookie_map)


COOKIE_FANOUT_SQL = (
    "WITH m AS (SELECT cookie, count(*) AS mappings, count(DISTINCT email) AS emails FROM cookie_emails "
    "WHERE cookie IS NOT NULL GROUP BY cookie HAVING count(*) >= 2), "
    "c AS (SELECT cookie, count(*) AS clicks FROM page_clicks GROUP BY cookie) "
    "SELECT m.cookie, m.mappings, m.emails, coalesce(c.clicks, 0) AS clicks FROM m LEFT JOIN c USING (cookie)"
)


def shared_emails(spark: SparkSession, root: str) -> DataFrame:
    """Emails held by more than one person."""
    return audience.shared_emails(tables.read_people(spark, root))


SHARED_EMAILS_SQL = (
    "SELECT email, count(*) AS people, count(DISTINCT gender) AS genders FROM people WHERE email IS NOT NULL "
    "GROUP BY email HAVING count(*) >= 2"
)
