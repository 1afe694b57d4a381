"""Damaged or interrupted input gives a stated result instead of a wrong one."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickatlas.functions.records import from_epoch_millis, key_long
from clickatlas.sources import topics
from clickatlas.sources.reports import JdbcReportStore
from clickatlas.streaming import counts, landing

# Made-up lines: each holds something besides one JSON value.
NOT_ONE_VALUE = ['{"url":"a"}{"url":"b"}', '{"url":"a"}}', '404 Not Found', '[1,2] x', '1] [2', '1,2', '1,"w":2']


def test_a_key_that_is_no_time_gives_no_time(spark):
    row = spark.range(1).select(from_epoch_millis(key_long(F.encode(F.lit("abcdefgh"), "utf-8")))).first()
    assert row[0] is None


def test_a_carriage_return_survives_landing(spark, scratch):
    path = f"{scratch}/landed-cr"
    spark.createDataFrame([("a\rb",), ("c",)], "value string").write.text(path)
    assert sorted(r[0] for r in landing.read_landed(spark, path).collect()) == ["a\rb", "c"]


def test_a_second_publish_continues_the_offsets(spark, scratch):
    path = f"{scratch}/published"
    records = spark.range(8).select(F.lit(b"k").alias("key"), F.lit(b"v").alias("value"))
    topics.publish(records, "clicks", path=path)
    topics.publish(records, "clicks", path=path)
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("topic", "partition", "offset").distinct().count() == 16


def test_a_half_written_snapshot_hides_no_counts(spark, scratch):
    out = f"{scratch}/counts"
    spark.createDataFrame([(5, 7)], "geoname_id long, count long").write.parquet(f"{out}/updates/period=0/batch_id=3")
    os.makedirs(f"{out}/snapshots/upto=50")
    read = counts.current_counts(spark, out, ["geoname_id"], counts.GEONAME_SCHEMA)
    assert [tuple(r) for r in read.collect()] == [(5, 7)]


def test_a_failed_connection_is_not_an_empty_history(spark):
    store = JdbcReportStore(spark, "jdbc:nosuchdriver://localhost/x", {})
    with pytest.raises(Exception):
        store.exists("continent")
