"""Checks that expose fan-out and lost rows in the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickatlas.operators.geography import location_names


def paired_totals(first: DataFrame, second: DataFrame, first_name: str, second_name: str) -> DataFrame:
    """One row holding two one-column totals side by side, without a join."""
    a = first.select(F.lit(0).alias("_side"), F.col(first.columns[0]).cast("long").alias("_v"))
    b = second.select(F.lit(1).alias("_side"), F.col(second.columns[0]).cast("long").alias("_v"))
    both = a.unionByName(b)
    return both.agg(
        F.coalesce(F.sum(F.when(F.col("_side") == 0, F.col("_v"))), F.lit(0)).cast("long").alias(first_name),
        F.coalesce(F.sum(F.when(F.col("_side") == 1, F.col("_v"))), F.lit(0)).cast("long").alias(second_name),
    ).withColumn("ok", F.col(first_name) == F.col(second_name))


def join_audit(id_counts: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows before and after the location join, from clicks counted per geoname_id."""
    per_id = locations.groupBy(F.col("geoname_id").cast("long").alias("geoname_id")).agg(
        F.count(F.lit(1)).alias("_rows"))
    joined = id_counts.join(per_id, "geoname_id", "left")
    return joined.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce(F.sum(F.col("count") * F.coalesce(F.col("_rows"), F.lit(1))), F.lit(0))
        .cast("long").alias("rows_after"),
    ).withColumn("ok", F.col("rows_before") == F.col("rows_after"))


def location_fanout(id_counts: DataFrame, locations: DataFrame) -> DataFrame:
    """Location ids listed more than once, their clicks and the extra rows they add."""
    repeated = (location_names(locations).groupBy("geoname_id").agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") >= 2))
    clicks = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return (repeated.join(id_counts.where(F.col("geoname_id").isNotNull()), "geoname_id", "left")
            .select("geoname_id", F.col("rows").cast("long").alias("rows"), clicks.alias("clicks"),
                    (clicks * (F.col("rows") - 1)).cast("long").alias("extra_rows")))


def lookup_status(click_geonames: DataFrame, ip_valid: str, locations: DataFrame) -> DataFrame:
    """Clicks per lookup outcome: invalid_address, no_block, no_location or located."""
    per_key = click_geonames.groupBy(F.col(ip_valid).alias("_valid"), "geoname_id").count()
    known = location_names(locations).select("geoname_id").distinct().withColumn("_known", F.lit(True))
    status = (F.when(~F.col("_valid"), "invalid_address")
              .when(F.col("geoname_id").isNull(), "no_block")
              .when(F.col("_known").isNull(), "no_location")
              .otherwise("located"))
    return (per_key.join(known, "geoname_id", "left")
            .groupBy(status.alias("status")).agg(F.sum("count").cast("long").alias("clicks")))
