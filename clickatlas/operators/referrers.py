"""Referrer traffic: host and day of each click, and clicks per host and day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickatlas.functions.text import click_day, referrer_host


def with_referrer_host(clicks: DataFrame, source: str = "refererUrl", out: str = "referrer_host") -> DataFrame:
    return clicks.withColumn(out, referrer_host(source))


def with_click_day(clicks: DataFrame, source: str = "timestamp", out: str = "dtime") -> DataFrame:
    return clicks.withColumn(out, click_day(source))


def referrer_daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (referrer_host, dtime); NULL host and NULL day are groups of their own.

    Partial aggregation runs before the shuffle, so a host with a large share
    of the clicks (direct traffic, a crawler) costs one row per task.
    """
    return (clicks.select(referrer_host("refererUrl").alias("referrer_host"),
                          click_day("timestamp").alias("dtime"))
            .groupBy("referrer_host", "dtime").count())
