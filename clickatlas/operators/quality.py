"""Data-quality reports on the raw click data: late landings, resent records, heavy cookies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickatlas.functions.records import epoch_millis, key_long

HOUR_SECONDS = 3600
DAY_SECONDS = 86400


def event_time(text: str = "timestamp"):
    """The click's event time text as a zone-free timestamp, NULL when it does not parse."""
    return F.col(text).try_cast("timestamp_ntz")


def landing_lag(clicks: DataFrame) -> DataFrame:
    """Per landing day: clicks, clicks with a readable event time, and how late they landed.

    lag = landed_at - event time in whole seconds. ``early`` counts clicks
    landed before their event time; ``late_hour`` and ``late_day`` count
    those landed more than an hour or a day after it.
    """
    lag = F.floor((epoch_millis("landed_at") - epoch_millis(event_time())) / 1000)
    rows = clicks.select(F.to_date("landed_at").alias("landed_day"), lag.alias("_lag"))
    return (rows.groupBy("landed_day").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count("_lag").alias("timed"),
        F.count(F.when(F.col("_lag") < 0, 1)).alias("early"),
        F.count(F.when(F.col("_lag") > HOUR_SECONDS, 1)).alias("late_hour"),
        F.count(F.when(F.col("_lag") > DAY_SECONDS, 1)).alias("late_day"),
        F.max("_lag").cast("long").alias("max_lag_seconds"))
        .withColumn("early", F.col("early").cast("long"))
        .withColumn("late_hour", F.col("late_hour").cast("long"))
        .withColumn("late_day", F.col("late_day").cast("long")))


def resent_records(records: DataFrame) -> DataFrame:
    """Record (key, value) pairs sent more than once, with how often and to how many partitions."""
    return (records.groupBy("key", "value")
            .agg(F.count(F.lit(1)).alias("sends"), F.countDistinct("partition").alias("partitions"),
                 F.min_by("offset", F.struct("timestamp", "offset")).alias("first_offset"))
            .where(F.col("sends") >= 2)
            .select(key_long("key").alias("sent_ms"), F.col("value").cast("string").alias("value"),
                    "sends", "partitions", "first_offset"))


def heavy_cookies(clicks: DataFrame, total: int, min_share: float = 0.01) -> DataFrame:
    """Cookies holding at least min_share of all clicks, with their addresses and direct share.

    ``total`` is the click count; at most 1 / min_share cookies qualify.
    """
    per_cookie = (clicks.where(F.col("cookie").isNotNull()).groupBy("cookie")
                  .agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("ip").alias("addresses"),
                       F.count(F.when(F.col("refererUrl").isNull() | (F.col("refererUrl") == ""), 1))
                       .alias("_direct")))
    return (per_cookie.where(F.col("clicks") / F.lit(total) >= min_share)
            .select("cookie", "clicks", (F.col("clicks") / F.lit(total)).alias("share"), "addresses",
                    (F.col("_direct") / F.col("clicks")).alias("direct_share")))


def batch_repeats(lines: DataFrame) -> DataFrame:
    """Landing batches whose lines repeat an earlier batch exactly, as a multiset.

    Each batch gets an order-independent fingerprint: its line count and two
    sums of 64-bit line hashes. Batches sharing a fingerprint are matched to
    the earliest of them by landing time (the number after the last '-' of the
    batch name, then the name).
    """
    landed_ms = F.substring_index(F.col("batch"), "-", -1).try_cast("long")
    prints = (lines.groupBy("batch")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum(F.xxhash64("line").cast("decimal(20,0)")).alias("_h1"),
                   F.sum(F.xxhash64(F.lit("second"), "line").cast("decimal(20,0)")).alias("_h2"))
              .withColumn("_order", F.struct(landed_ms.alias("ms"), F.col("batch").alias("name"))))
    keys = ["lines", "_h1", "_h2"]
    first = prints.groupBy(*keys).agg(F.min("_order").alias("_first"))
    return (prints.join(first, keys)
            .where(F.col("_order") != F.col("_first"))
            .select("batch", F.col("_first.name").alias("original_batch"), "lines"))
