"""Upkeep of report history: rebuilding it from the clicks, and telling repeated runs apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickatlas.operators.geography import location_names
from clickatlas.schemas import GEOGRAPHY_REPORTS
from clickatlas.session import ensure_checkpoint_dir


def run_month(landed_at: str) -> Column:
    """The first monthly run that counts a click, in months since 1970: the start of the month after it landed."""
    return (F.year(landed_at) - 1970) * 12 + F.month(landed_at)


def monthly_history(click_geonames: DataFrame, locations: DataFrame) -> DataFrame:
    """Geography reports as of the start of every month: report, name, count and last_modified_time.

    ``click_geonames`` holds clicks with landed_at and their matched geoname_id. Counts are
    running totals. A name stays in all later runs, up to the first run after the latest
    click. The clicks are read once and reduced to a count for each month and location id.
    """
    ensure_checkpoint_dir(click_geonames.sparkSession)
    monthly = (click_geonames.where("landed_at is not null").groupBy(run_month("landed_at").alias("run"), "geoname_id").count()
               .join(location_names(locations), "geoname_id", "left"))
    names = F.explode(F.array(*(F.struct(F.lit(report).alias("report"), F.col(column).alias("name"))
                                for report, column in GEOGRAPHY_REPORTS.items())))
    added = (monthly.select("run", "count", names.alias("x")).groupBy("run", "x.report", "x.name")
             .agg(F.sum("count").alias("count")).checkpoint(eager=True))
    last = added.agg(F.max("run")).first()[0]
    # One row per report, name and month with new clicks, so a window holds at most one row a month.
    name = Window.partitionBy("report", "name").orderBy("run")
    totals = added.select("report", "name", "run", F.sum("count").over(name).cast("long").alias("count"),
                          F.lead("run").over(name).alias("next"))
    runs = F.explode(F.sequence("run", F.coalesce(F.col("next") - 1, F.lit(last))))
    return totals.select("report", "name", "count", runs.alias("run")).select(
        "report", "name", "count",
        F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_ym_interval(0, run)").alias("last_modified_time"))


def mark_copies(history: DataFrame, name: str, stamp: str) -> DataFrame:
    """Add surplus: whether a row repeats the name and run of a row with a smaller id. NULL names are equal."""
    same = Window.partitionBy(name, stamp).orderBy("id")
    return history.withColumn("surplus", F.row_number().over(same) > 1)
