"""Streams over record files that arrive in parts, stopped and restarted between parts."""

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickatlas.operators.blocks import usable_blocks
from clickatlas.operators.prefix_join import KeyedBlocks
from clickatlas.operators.audience import audience_counts, audience_grain, clicks_per_cookie
from clickatlas.operators.referrers import referrer_daily_counts
from clickatlas.plans.geography_queries import geography_counts_of
from clickatlas.sources import tables, topics
from clickatlas.streaming import counts, landing, queries


@pytest.fixture(scope="module")
def parts(spark, root, scratch):
    """The stored records split by partition into three files, published one by one."""
    records = tables.read_records(spark, root)
    base = os.path.join(scratch, "records-" + uuid.uuid4().hex)
    paths = []
    for p in range(3):
        path = os.path.join(base, "staged", f"part-{p}")
        records.where(F.col("partition") == p).coalesce(1).write.parquet(path)
        paths.append([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")][0])
    return records, base, paths


def _publish(base, path, i):
    os.makedirs(os.path.join(base, "topic"), exist_ok=True)
    os.link(path, os.path.join(base, "topic", f"records-{i}.parquet"))


def _batch_clicks(records):
    return counts.stream_clicks(records)


def test_landing_resumes_without_loss_or_repeats(spark, parts):
    records, base, paths = parts
    out = os.path.join(base, "landing-" + uuid.uuid4().hex)
    topic = os.path.join(base, "topic")
    for i, path in enumerate(paths):
        _publish(base, path, i)
        query = landing.land_raw(topics.record_stream(spark, topic, 1), out + "/lines", out + "/checkpoint",
                                 available_now=True)
        query.awaitTermination()
    landed = Counter(r["line"] for r in landing.read_landed(spark, out + "/lines").collect())
    assert landed == Counter(r["value"] for r in records.select(F.col("value").cast("string")).collect())


@pytest.mark.parametrize("snapshot_every", [50, 1])
def test_running_counts_survive_restarts(spark, root, parts, scratch, monkeypatch, snapshot_every):
    monkeypatch.setattr(counts, "SNAPSHOT_EVERY", snapshot_every)
    records, base, paths = parts
    topic = os.path.join(scratch, "topic-" + uuid.uuid4().hex)
    os.makedirs(topic)
    out = os.path.join(scratch, "counts-" + uuid.uuid4().hex)
    blocks = KeyedBlocks(usable_blocks(tables.read_blocks(spark, root)))
    cookie_map, people = tables.read_cookie_map(spark, root), tables.read_people(spark, root)
    for i, path in enumerate(paths):
        os.link(path, os.path.join(topic, f"records-{i}.parquet"))
        for start in (
            lambda: counts.start_referrer_counts(topics.record_stream(spark, topic, 1), out + "/ref", out + "/c1"),
            lambda: counts.start_geography_counts(topics.record_stream(spark, topic, 1), blocks, out + "/geo",
                                                  out + "/c2"),
            lambda: counts.start_audience_counts(topics.record_stream(spark, topic, 1), out + "/aud", out + "/c3"),
        ):
            query = start()
            query.awaitTermination()
    clicks = _batch_clicks(records).withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    expected_ref = Counter(tuple(r) for r in referrer_daily_counts(clicks).collect())
    got_ref = Counter(tuple(r) for r in counts.referrer_counts(spark, out + "/ref")
                      .select("referrer_host", "dtime", "count").collect())
    assert got_ref == expected_ref
    expected_geo = Counter(tuple(r) for r in geography_counts_of(spark, root, clicks).collect())
    got_geo = Counter(tuple(r) for r in counts.geography_counts(spark, out + "/geo",
                                                                tables.read_locations(spark, root)).collect())
    assert got_geo == expected_geo
    expected_aud = Counter(tuple(r) for r in audience_counts(audience_grain(clicks, cookie_map, people)).collect())
    assert Counter(tuple(r) for r in counts.audience_counts(spark, out + "/aud", cookie_map, people).collect()) == expected_aud
    snapshots = os.path.join(out, "ref", "snapshots")
    assert os.path.exists(snapshots) == (snapshot_every == 1)


@pytest.fixture(scope="module")
def backlog(spark, small_root, scratch):
    """A root whose stored records lie in six files."""
    base = os.path.join(scratch, "backlog-" + uuid.uuid4().hex)
    tables.read_records(spark, small_root).repartition(6).write.parquet(os.path.join(base, "click_records.parquet"))
    for name in ("cookie_emails", "people"):
        spark.read.parquet(os.path.join(small_root, f"{name}.parquet")).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_a_backlog_of_small_files_lands_in_one_batch(spark, backlog):
    out = os.path.join(backlog, "landing")
    landed = queries.stream_landing(spark, backlog, out)
    assert landed.count() == tables.read_records(spark, backlog).count()
    assert [name for name in os.listdir(os.path.join(out, "checkpoint", "commits")) if name.isdigit()] == ["0"]


def test_running_referrer_counts_take_a_backlog_in_one_batch(spark, backlog):
    out = os.path.join(backlog, "referrers")
    assert queries.streaming_referrer_counts(spark, backlog, out).count() > 0
    assert os.listdir(os.path.join(out, "counts", "updates")) == ["period=0"]
    assert os.listdir(os.path.join(out, "counts", "updates", "period=0")) == ["batch_id=0"]


def test_running_audience_counts_take_a_backlog_in_one_batch(spark, backlog):
    out = os.path.join(backlog, "audience")
    assert queries.streaming_audience_counts(spark, backlog, out).count() > 0
    assert os.listdir(os.path.join(out, "counts", "updates", "period=0")) == ["batch_id=0"]


def _parses(df):
    """How often the plan names the JSON parser."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


def test_running_referrer_counts_parse_each_record_once(spark, small_root):
    clicks = counts.stream_clicks(tables.read_records(spark, small_root))
    assert _parses(referrer_daily_counts(clicks)) == _parses(clicks.select("url"))


def test_running_audience_counts_parse_each_record_once(spark, small_root):
    clicks = counts.stream_clicks(tables.read_records(spark, small_root))
    assert _parses(clicks_per_cookie(clicks)) == _parses(clicks.select("url"))
