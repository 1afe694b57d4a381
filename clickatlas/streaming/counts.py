"""Running click counts over the click topic.

Each stream keeps its counts in Spark's state store under its checkpoint.
After every micro-batch the counts that changed are written under
``<out>/updates/period=<p>/batch_id=<n>``; a replayed batch overwrites its own
folder, so output stays exact across restarts. The current counts are, per key,
the row of the latest batch that touched it. Every ``SNAPSHOT_EVERY`` batches
a period ends and the current counts are also written as
``<out>/snapshots/upto=<n>``. A read takes the newest finished snapshot and
lists only the periods after it, however long the stream has run.

Geography counts are kept per address, and each batch looks up the addresses that it
changed, so a block list of any size joins as it does in a batch job. Audience counts
are kept per cookie: a crawler cookie is one row after partial aggregation, and mappings
and people join when the report is read, however large they are. The reports are rolled
up when read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickatlas.functions.ipv4 import ip_number
from clickatlas.functions.text import click_day, referrer_host
from clickatlas.operators import audience, geography
from clickatlas.operators.prefix_join import KeyedBlocks, longest_prefix_join
from clickatlas.session import list_subfolders, path_exists
from clickatlas.sources.json_lines import decode_every


def stream_clicks(records: DataFrame) -> DataFrame:
    """One click per record: the value's JSON object fields, or all NULL."""
    return decode_every(records.select(F.col("value").cast("string").alias("line")))


SNAPSHOT_EVERY = 50


def _sink(counts: DataFrame, out: str, checkpoint: str, available_now: bool, keys: Sequence[str],
          schema: str, extend: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A lookup may read the batch more than once, and each read would run the stateful step again.
        changed = extend(batch.persist()) if extend else batch
        changed.write.mode("overwrite").parquet(f"{out}/updates/period={batch_id // SNAPSHOT_EVERY}/batch_id={batch_id}")
        if extend:
            batch.unpersist()
        if batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0:
            snapshot = current_counts(batch.sparkSession, out, keys, schema, upto=batch_id)
            snapshot.write.mode("overwrite").parquet(f"{out}/snapshots/upto={batch_id}")

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, out: str, keys: Sequence[str], schema: str,
                   upto: int | None = None) -> DataFrame:
    """Per key, the count and any other columns from the latest batch that updated it (up to batch ``upto``)."""
    marks = sorted(int(name.split("=", 1)[1]) for name in list_subfolders(spark, f"{out}/snapshots")
                   if name.startswith("upto="))
    # Newest first; a snapshot that is still being written, or was cut off, has no _SUCCESS file.
    finished = (m for m in reversed(marks) if (upto is None or m < upto)
                and path_exists(spark, f"{out}/snapshots/upto={m}/_SUCCESS"))
    parts = []
    after = next(finished, -1)
    if after >= 0:
        parts.append(spark.read.schema(schema).parquet(f"{out}/snapshots/upto={after}")
                     .withColumn("batch_id", F.lit(after).cast("long")))
    periods = [name for name in list_subfolders(spark, f"{out}/updates")
               if name.startswith("period=") and int(name.split("=", 1)[1]) >= after // SNAPSHOT_EVERY]
    if periods:
        updates = (spark.read.schema(schema + ", batch_id long").option("basePath", f"{out}/updates")
                   .parquet(*(f"{out}/updates/{name}" for name in periods)))
        in_range = F.col("batch_id") > after
        if upto is not None:
            in_range = in_range & (F.col("batch_id") <= upto)
        parts.append(updates.where(in_range).drop("period"))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(*(F.max_by(c, "batch_id").alias(c) for c in values))


REFERRER_SCHEMA = "referrer_host string, dtime date, count long"
GEONAME_SCHEMA = "geoname_id long, count long"
ADDRESS_SCHEMA = "ip string, " + GEONAME_SCHEMA
COOKIE_SCHEMA = "cookie string, count long"


def start_referrer_counts(records: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    clicks = stream_clicks(records)
    counts = (clicks.select(referrer_host("refererUrl").alias("referrer_host"), click_day("timestamp").alias("dtime"))
              .groupBy("referrer_host", "dtime").count())
    return _sink(counts, out, checkpoint, available_now, ["referrer_host", "dtime"], REFERRER_SCHEMA)


def referrer_counts(spark: SparkSession, out: str) -> DataFrame:
    return current_counts(spark, out, ["referrer_host", "dtime"], REFERRER_SCHEMA)


def start_geography_counts(records: DataFrame, blocks: KeyedBlocks, out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Running clicks per address, with its matched geoname_id; invalid addresses count as NULL."""
    address = F.when(ip_number(F.col("ip")).isNotNull(), F.col("ip")).alias("ip")
    return _sink(stream_clicks(records).groupBy(address).count(), out, checkpoint, available_now, ["ip"], ADDRESS_SCHEMA,
                 extend=lambda changed: longest_prefix_join(changed, blocks))


def geography_counts(spark: SparkSession, out: str, locations: DataFrame) -> DataFrame:
    """The three geography reports, (report, name, count), from the running address counts."""
    ids = (current_counts(spark, out, ["ip"], ADDRESS_SCHEMA)
           .groupBy("geoname_id").agg(F.sum("count").alias("count")))
    return geography.geography_counts(geography.location_grain_counts(ids, locations))


def start_audience_counts(records: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running clicks per cookie."""
    return _sink(audience.clicks_per_cookie(stream_clicks(records)), out, checkpoint, available_now, ["cookie"], COOKIE_SCHEMA)


def audience_counts(spark: SparkSession, out: str, cookie_map: DataFrame, people: DataFrame) -> DataFrame:
    """Both audience reports, (report, value, count), from the running counts and the mappings and people as they are now."""
    per_cookie = current_counts(spark, out, ["cookie"], COOKIE_SCHEMA)
    return audience.audience_counts(audience.cookies_grain(per_cookie, cookie_map, people))
