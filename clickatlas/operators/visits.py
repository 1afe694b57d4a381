"""Visits: clicks of one cookie in order of time, active visitors per day, and the sites that send them.

A crawler cookie can hold a large share of all clicks, so a cookie's clicks are never
sorted as a whole. They are first reduced to slots of time, and only the slots of a
cookie, of which there are at most as many as fit its years, are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickatlas.functions.records import epoch_millis
from clickatlas.functions.text import click_day, click_time, referrer_host
from clickatlas.operators.joins import join_dimension
from clickatlas.session import ensure_checkpoint_dir

# A longer pause than this ends a visit.
PAUSE_MINUTES = 30
# Calendar days, the day itself included, over which weekly and monthly visitors are counted.
WEEK, MONTH = 7, 30
# Clicks of a cookie within this time are put in order by one task.
SOURCE_SLOT_MINUTES = 60


def _slot(time: str, minutes: int) -> Column:
    return F.floor(epoch_millis(time) / (minutes * 60_000))


def visits(clicks: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per visit: cookie, started_at, ended_at, clicks, pages and referrer_host.

    A visit ends when more than ``pause_minutes`` lie between a click and the cookie's next.
    pages counts distinct URLs. referrer_host is that of the first click; of several at the
    same time the smallest counts, NULL last. Clicks without a cookie or a valid time do
    not count.
    """
    timed = clicks.select("cookie", "url", click_time("timestamp").alias("time"), referrer_host("refererUrl").alias("host"))
    timed = timed.withColumn("slot", _slot("time", pause_minutes)).where("cookie is not null and slot is not null")
    # Clicks in one slot of a pause's length always belong together. All steps below start from this one shuffle,
    # as long as they read the same columns of the clicks.
    first = F.min(F.struct("time", F.isnull("host").alias("unknown"), "host")).alias("first")
    seen = timed.repartition("cookie", "slot").groupBy("cookie", "slot", "url").agg(
        first, F.max("time").alias("last"), F.count(F.lit(1)).alias("clicks"))
    slots = seen.groupBy("cookie", "slot").agg(F.min("first.time").alias("begin"), F.max("last").alias("end"))
    in_order = Window.partitionBy("cookie").orderBy("slot")
    pause = epoch_millis("begin") - epoch_millis(F.lag("end").over(in_order))
    opened = slots.withColumn("goes_on", F.coalesce(pause <= pause_minutes * 60_000, F.lit(False)))
    started = F.last(F.when(~F.col("goes_on"), F.col("begin")), ignorenulls=True).over(in_order)
    # Only visits over several slots have to be put together; their pages may repeat from slot to slot.
    several = F.col("goes_on") | F.lead("goes_on", 1, False).over(in_order)
    shared = opened.select("cookie", "slot", F.when(several, started).alias("started_at")).where("started_at is not null")
    joined = seen.join(shared, ["cookie", "slot"], "left")
    totals = (F.min("first").alias("first"), F.max("last").alias("last"), F.sum("clicks").alias("clicks"))
    short = joined.where("started_at is null").groupBy("cookie", "slot")
    long = (joined.where("started_at is not null").groupBy("cookie", "started_at", "url").agg(*totals)
            .groupBy("cookie", "started_at"))
    short, long = (v.agg(*totals, F.count("url").alias("pages")).select(
        "cookie", F.col("first.time").alias("started_at"), F.col("last").alias("ended_at"), "clicks", "pages",
        F.col("first.host").alias("referrer_host")) for v in (short, long))
    return short.union(long)


def active_visitors(clicks: DataFrame) -> DataFrame:
    """Distinct cookies per calendar day, and in the 7 and 30 days that end with it: day, daily, weekly and monthly.

    Days without clicks are listed while the last 30 days had any. Each active day of a cookie
    adds it to the following days until the span ends or its next active day takes over, so
    the counts are running sums of few changes and no cookie is counted twice.
    """
    active = clicks.select("cookie", click_day("timestamp").alias("day")).where("cookie is not null and day is not null").distinct()
    following = F.lead("day").over(Window.partitionBy("cookie").orderBy("day"))
    spans = {"daily": 1, "weekly": WEEK, "monthly": MONTH}
    changes = [F.struct(F.lit(name).alias("span"), F.lit(step).cast("long").alias("step"), day.alias("day"))
               for name, length in spans.items()
               for step, day in ((1, F.col("day")), (-1, F.least(F.date_add("day", length), F.col("next"))))]
    changes = (active.withColumn("next", following).select(F.explode(F.array(*changes)).alias("change")).select("change.*")
               .groupBy("day").agg(*(F.sum(F.when(F.col("span") == n, F.col("step")).otherwise(0)).alias(n) for n in spans)))
    clicked = active.select("day").distinct()
    listed = clicked.select(F.explode(F.sequence("day", F.date_add("day", MONTH - 1))).alias("day")).distinct()
    # One row per calendar day is left here, however many clicks there are.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = listed.join(changes, "day", "full").select("day", *(
        F.sum(F.coalesce(n, F.lit(0))).over(so_far).cast("long").alias(n) for n in spans))
    latest = clicked.agg(F.max("day").alias("latest"))
    return days.join(F.broadcast(latest), F.col("day") <= F.col("latest")).where("monthly > 0").drop("latest")


def traffic_sources(clicks: DataFrame, own_hosts: DataFrame | None = None) -> DataFrame:
    """Clicks per outside site that last brought their visitor: source, clicks and carried.

    ``own_hosts`` has one column with the site's own hosts, by default the hosts of all
    clicked URLs. A click with an outside referrer has that host as its source. Any other
    takes the source of its cookie's latest such click at or before its own time, the
    smallest host if several share that time, and counts as carried. Clicks without a
    cookie or a valid time neither take nor lend a source.
    """
    own = clicks.select(referrer_host("url")) if own_hosts is None else own_hosts
    own = own.toDF("host").where("host is not null").distinct().withColumn("own", F.lit(True))
    # Kept, because the join measures the hosts before it looks them up.
    ensure_checkpoint_dir(clicks.sparkSession)
    own = own.checkpoint()
    hosts = clicks.select("cookie", click_time("timestamp").alias("time"), referrer_host("refererUrl").alias("host"))
    known = join_dimension(hosts, own, "host", "left").select(
        "cookie", "time", F.when(F.col("own").isNull() & (F.col("host") != ""), F.col("host")).alias("outside"))
    # One shuffle serves both the order within slots and what passes between them.
    moments = (known.where("cookie is not null and time is not null").withColumn("slot", _slot("time", SOURCE_SLOT_MINUTES))
               .repartition("cookie", "slot").groupBy("cookie", "slot", "time").agg(
                   F.min("outside").alias("lent"), F.count_if(F.col("outside").isNull()).alias("clicks")))
    within = Window.partitionBy("cookie", "slot").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moments = moments.withColumn("source", F.last("lent", ignorenulls=True).over(within))
    # Clicks before the first source of their slot take the latest one of earlier slots, all the same one.
    slots = moments.groupBy("cookie", "slot").agg(
        F.max_by("source", "time").alias("latest"), F.sum(F.when(F.col("source").isNull(), F.col("clicks"))).alias("clicks"))
    earlier = Window.partitionBy("cookie").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    taken = moments.where("source is not null").select("source", "clicks").union(
        slots.select(F.last("latest", ignorenulls=True).over(earlier), "clicks")).where("clicks > 0")
    none = F.lit(0).cast("long")
    parts = taken.select("source", "clicks", F.when(F.col("source").isNotNull(), F.col("clicks")).otherwise(none).alias("carried"))
    parts = parts.union(known.where("outside is not null or cookie is null or time is null").select("outside", F.lit(1).cast("long"), none))
    return parts.groupBy("source").agg(F.sum("clicks").alias("clicks"), F.sum("carried").alias("carried"))
