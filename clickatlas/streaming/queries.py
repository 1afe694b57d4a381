"""Streaming queries over the stored click topic records.

Each query streams ``<root>/click_records.parquet`` with the declared record
schema, runs until every available record is processed, then starts again
from the same checkpoint to show that a restart neither loses nor repeats a
record, and returns the result read from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickatlas.operators.blocks import usable_blocks
from clickatlas.plans.sql_fragments import (RECORD_CLICKS, audience_counts_sql, geography_counts_sql,
                                            referrer_counts_sql)
from clickatlas.operators.prefix_join import KeyedBlocks
from clickatlas.session import ensure_checkpoint_dir, work_dir
from clickatlas.sources import tables, topics
from clickatlas.streaming import counts, landing


CLICK_TOPIC = "web-clicks"
# Stored records that one micro-batch takes. A bound in files would make a backlog of many small files
# wait a trigger interval for each.
BATCH_BYTES = 1 << 30


def _records(spark: SparkSession, root: str) -> DataFrame:
    return topics.record_stream(spark, tables.table_path(root, "click_records"), topic=CLICK_TOPIC,
                                max_bytes_per_trigger=BATCH_BYTES)


def _run_twice(start) -> None:
    for _ in range(2):
        query = start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def stream_landing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the topic's record values as text every 10 seconds, stop, resume, read back."""
    base = out or work_dir(spark, "landing")
    path, checkpoint = f"{base}/lines", f"{base}/checkpoint"
    for _ in range(2):
        query = landing.land_raw(_records(spark, root), path, checkpoint)
        query.processAllAvailable()
        query.stop()
    return landing.read_landed(spark, path)


def streaming_referrer_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running clicks per referrer host and day over the topic."""
    base = out or work_dir(spark, "stream_referrers")
    _run_twice(lambda: counts.start_referrer_counts(_records(spark, root), f"{base}/counts", f"{base}/checkpoint"))
    return counts.referrer_counts(spark, f"{base}/counts")


def streaming_geography_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running clicks per continent, country and city over the topic."""
    ensure_checkpoint_dir(spark)
    base = out or work_dir(spark, "stream_geography")
    blocks = KeyedBlocks(usable_blocks(tables.read_blocks(spark, root)))
    _run_twice(lambda: counts.start_geography_counts(_records(spark, root), blocks, f"{base}/counts",
                                                     f"{base}/checkpoint"))
    return counts.geography_counts(spark, f"{base}/counts", tables.read_locations(spark, root))


def streaming_audience_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running gender and birth-year counts of identified clicks over the topic."""
    base = out or work_dir(spark, "stream_audience")
    _run_twice(lambda: counts.start_audience_counts(_records(spark, root), f"{base}/counts", f"{base}/checkpoint"))
    return counts.audience_counts(spark, f"{base}/counts", tables.read_cookie_map(spark, root), tables.read_people(spark, root))


STREAM_LANDING_SQL = "SELECT decode(value) AS line FROM click_records"

# The batch counts over the same records, which the running counts must equal.
STREAMING_REFERRER_COUNTS_SQL = referrer_counts_sql(RECORD_CLICKS)
STREAMING_GEOGRAPHY_COUNTS_SQL = geography_counts_sql(RECORD_CLICKS)
STREAMING_AUDIENCE_COUNTS_SQL = audience_counts_sql(RECORD_CLICKS)
