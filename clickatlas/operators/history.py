"""Dashboard queries over stored report history.

Report tables are append-only: every run adds its full totals with a stamp
(geography) or without one (referrers). These functions are what the
dashboards chart: a filtered time series, peaks, totals and shares, and
top-k rows. Time bounds are zone-free literals, so the range filter reaches
the Parquet scan as a pushed predicate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickatlas.functions.labels import COUNTRY_THRESHOLDS, REFERRER_THRESHOLDS, band
from clickatlas.functions.records import ntz_literal

# The referrer dashboard's fixed range, inclusive at both ends.
REFERRER_RANGE = (dt.datetime(2014, 10, 1, 20, 0, 0), dt.datetime(2019, 10, 16, 19, 59, 59))
# The geography dashboards look back this far from now.
LOOKBACK = dt.timedelta(hours=6)


def _ts(value: dt.datetime | str) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def in_time_range(df: DataFrame, column: str, start: dt.datetime | str, end: dt.datetime | str) -> DataFrame:
    """Rows whose time lies in [start, end], zone-free."""
    lo = ntz_literal(_ts(start))
    hi = ntz_literal(_ts(end))
    return df.where(F.col(column).between(lo, hi))


def default_range(history: DataFrame, column: str = "last_modified_time",
                  end: dt.datetime | str | None = None,
                  start: dt.datetime | str | None = None) -> tuple[dt.datetime, dt.datetime]:
    """The dashboard's range: up to ``end`` (default the latest stamp) and six hours back."""
    if end is None:
        end = history.agg(F.max(column)).first()[0]
        if end is None:
            end = dt.datetime(1970, 1, 1)
    end = _ts(end)
    start = _ts(start) if start is not None else end - LOOKBACK
    return start, end


def referrer_totals(urlcount: DataFrame, start=REFERRER_RANGE[0], end=REFERRER_RANGE[1]) -> DataFrame:
    """Per host in range: latest day and summed count; runs are not told apart."""
    rows = in_time_range(urlcount, "dtime", start, end)
    return (rows.groupBy("referrer_host")
            .agg(F.max("dtime").alias("time"), F.sum("count").cast("long").alias("count"))
            .select("time", F.col("referrer_host").alias("metric"), "count"))


def top_by_count(df: DataFrame, n: int = 10, metric: str = "metric") -> DataFrame:
    """The n rows with the largest count, ties by metric ascending with NULL last."""
    return df.orderBy(F.desc("count"), F.asc_nulls_last(metric)).limit(n)


def top_referrers(urlcount: DataFrame, n: int = 10, start=REFERRER_RANGE[0], end=REFERRER_RANGE[1]) -> DataFrame:
    return top_by_count(referrer_totals(urlcount, start, end), n)


def referrer_bands(urlcount: DataFrame, n: int = 10, start=REFERRER_RANGE[0], end=REFERRER_RANGE[1]) -> DataFrame:
    top = top_referrers(urlcount, n, start, end)
    return top.withColumn("band", band("count", REFERRER_THRESHOLDS))


def report_series(history: DataFrame, name: str, start, end, stamp: str = "last_modified_time") -> DataFrame:
    """Known-name rows of runs in range as (time, metric, count), by time then metric."""
    rows = in_time_range(history, stamp, start, end).where(F.col(name).isNotNull())
    return (rows.select(F.col(stamp).alias("time"), F.col(name).alias("metric"), "count")
            .orderBy("time", "metric"))


def peaks(history: DataFrame, name: str, start, end) -> DataFrame:
    """The largest stored count of each known name over the runs in range."""
    rows = in_time_range(history, "last_modified_time", start, end).where(F.col(name).isNotNull())
    return rows.groupBy(F.col(name).alias("metric")).agg(F.max("count").alias("count"))


def peak_bands(history: DataFrame, name: str, start, end, thresholds=COUNTRY_THRESHOLDS) -> DataFrame:
    return peaks(history, name, start, end).withColumn("band", band("count", thresholds))


def shares(history: DataFrame, name: str, start, end) -> DataFrame:
    """Summed count per known name over the runs in range, and its share of all of them.

    The share's denominator is a window over the aggregated rows, one per
    name, not over the history itself.
    """
    rows = in_time_range(history, "last_modified_time", start, end).where(F.col(name).isNotNull())
    totals = rows.groupBy(F.col(name).alias("metric")).agg(F.sum("count").cast("long").alias("count"))
    whole = F.sum("count").over(Window.partitionBy())
    return totals.withColumn("share", F.try_divide(F.col("count").cast("double"), whole.cast("double")))


def top_rows(history: DataFrame, name: str, start, end, n: int = 10) -> DataFrame:
    """The n largest stored rows in range, not grouped; ties by name then time."""
    rows = in_time_range(history, "last_modified_time", start, end).where(F.col(name).isNotNull())
    return (rows.select(F.col("last_modified_time").alias("time"), F.col(name).alias("metric"), "count")
            .orderBy(F.desc("count"), F.asc("metric"), F.asc("time")).limit(n))


def current_values(series: DataFrame) -> DataFrame:
    """One row per metric: its latest time and the count at that time (largest on ties)."""
    return (series.groupBy("metric")
            .agg(F.max("time").alias("time"),
                 F.max_by("count", F.struct("time", "count")).alias("count")))


def duplicate_runs(history: DataFrame, report: str, name: str) -> DataFrame:
    """Runs (stamps) where some name was stored more than once."""
    return (history.groupBy("last_modified_time")
            .agg(F.count(F.lit(1)).alias("rows"),
                 (F.countDistinct(name) + F.max(F.col(name).isNull().cast("int"))).alias("groups"))
            .where(F.col("rows") > F.col("groups"))
            .select(F.lit(report).alias("report"), "last_modified_time", "rows", "groups"))
