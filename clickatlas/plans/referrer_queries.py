"""Referrer traffic queries: hosts, days, daily counts and the dashboard's top referrers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickatlas.functions.records import ntz_literal
from clickatlas.functions.text import click_day, referrer_host
from clickatlas.operators import history
from clickatlas.operators.referrers import referrer_daily_counts as daily_counts
from clickatlas.plans.sql_fragments import LANDED_CLICKS, day_sql, host_sql, referrer_counts_sql
from clickatlas.sources import tables
from clickatlas.sources.json_lines import decode_lenient


def referrer_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Each click's referrer and its host by the slash rule."""
    clicks = tables.read_clicks(spark, root)
    return clicks.select("refererUrl", referrer_host("refererUrl").alias("referrer_host"))


REFERRER_HOSTS_SQL = f"SELECT refererUrl, {host_sql('refererUrl')} AS referrer_host FROM page_clicks"


def click_days(spark: SparkSession, root: str) -> DataFrame:
    """Each click's event time text and its day."""
    clicks = tables.read_clicks(spark, root)
    return clicks.select("timestamp", click_day("timestamp").alias("dtime"))


CLICK_DAYS_SQL = f"SELECT timestamp, {day_sql('timestamp')} AS dtime FROM page_clicks"


def referrer_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per referrer host and day over all stored clicks."""
    return daily_counts(tables.read_clicks(spark, root))


REFERRER_DAILY_COUNTS_SQL = (
    f"SELECT {host_sql('refererUrl')} AS referrer_host, {day_sql('timestamp')} AS dtime, "
    "count(*) AS count FROM page_clicks GROUP BY ALL"
)


def top_referrers_from_clicks(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n hosts with most clicks on days in the referrer dashboard's range."""
    start, end = history.REFERRER_RANGE
    counts = daily_counts(tables.read_clicks(spark, root))
    midnight = F.col("dtime").cast("timestamp_ntz")
    in_range = counts.where(midnight.between(ntz_literal(start), ntz_literal(end)))
    per_host = (in_range.groupBy("referrer_host")
                .agg(F.max("dtime").alias("time"), F.sum("count").cast("long").alias("count"))
                .select("time", F.col("referrer_host").alias("metric"), "count"))
    return history.top_by_count(per_host, n)


TOP_REFERRERS_FROM_CLICKS_SQL = (
    "WITH d AS (SELECT " + host_sql("refererUrl") + " AS metric, " + day_sql("timestamp") + " AS dtime "
    "FROM page_clicks) "
    "SELECT max(dtime) AS time, metric, count(*) AS count FROM d "
    "WHERE CAST(dtime AS TIMESTAMP) BETWEEN TIMESTAMP '2014-10-01 20:00:00' AND TIMESTAMP '2019-10-16 19:59:59' "
    "GROUP BY metric ORDER BY count DESC, metric ASC NULLS LAST LIMIT 10"
)


def referrer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stored referrer counts summed per host over the dashboard's fixed range."""
    return history.referrer_totals(tables.read_urlcount(spark, root))


_URL_TOTALS = (
    "SELECT max(dtime) AS time, referrer_host AS metric, CAST(sum(count) AS BIGINT) AS count FROM urlcount "
    "WHERE dtime BETWEEN TIMESTAMP '2014-10-01 20:00:00' AND TIMESTAMP '2019-10-16 19:59:59' "
    "GROUP BY referrer_host"
)
REFERRER_TOTALS_SQL = _URL_TOTALS


def top_referrers(spark: SparkSession, root: str) -> DataFrame:
    """The ten hosts with the largest stored totals in the fixed range."""
    return history.top_referrers(tables.read_urlcount(spark, root))


TOP_REFERRERS_SQL = f"SELECT * FROM ({_URL_TOTALS}) ORDER BY count DESC, metric ASC NULLS LAST LIMIT 10"


def referrer_bands(spark: SparkSession, root: str) -> DataFrame:
    """The top referrers, each marked 1 when its total reaches 80."""
    return history.referrer_bands(tables.read_urlcount(spark, root))


REFERRER_BANDS_SQL = (
    f"SELECT *, CAST(CASE WHEN count >= 80 THEN 1 ELSE 0 END AS INTEGER) AS band FROM ({TOP_REFERRERS_SQL})"
)


def landed_referrer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per referrer host and day, decoded from the landed JSON lines."""
    clicks = decode_lenient(tables.read_landed_lines(spark, root))
    return daily_counts(clicks)


LANDED_REFERRER_COUNTS_SQL = referrer_counts_sql(LANDED_CLICKS)
