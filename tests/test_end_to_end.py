"""From topic records to landed text to appended reports, checked against direct counts."""

import datetime as dt
import os
import uuid
from collections import Counter

from pyspark.sql import functions as F

from clickatlas.operators import audience
from clickatlas.operators.referrers import referrer_daily_counts
from clickatlas.plans import jobs
from clickatlas.plans.geography_queries import geography_counts_of
from clickatlas.sources import tables, topics
from clickatlas.sources.reports import ReportStore
from clickatlas.streaming import counts, landing

AT = dt.datetime(2031, 5, 6, 7, 8, 9)


def test_landing_then_reports(spark, root, scratch):
    base = os.path.join(scratch, "e2e-" + uuid.uuid4().hex)
    query = landing.land_raw(topics.record_stream(spark, tables.table_path(root, "click_records")),
                             base + "/landed", base + "/checkpoint", available_now=True)
    query.awaitTermination()
    store = ReportStore(spark, base + "/reports")
    cookie_map, people = tables.read_cookie_map(spark, root), tables.read_people(spark, root)
    runs = jobs.run_landed_reports(spark, base + "/landed", tables.read_blocks(spark, root),
                                   tables.read_locations(spark, root), cookie_map, people, store, AT)
    # The same clicks straight from the records, skipping blank values as landing then decoding does.
    records = tables.read_records(spark, root)
    text = F.col("value").cast("string")
    direct = counts.stream_clicks(records.where(~text.rlike(r"^\s*\z")))
    direct = direct.withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))

    geo = Counter((r["report"], r["name"], r["count"]) for r in runs["geography"].rows.collect())
    assert geo == Counter(tuple(r) for r in geography_counts_of(spark, root, direct).collect())
    assert {r["last_modified_time"] for r in runs["geography"].rows.collect()} == {AT}

    ref = Counter(tuple(r) for r in runs["referrers"].rows.collect())
    assert ref == Counter(tuple(r) for r in referrer_daily_counts(direct).collect())

    aud = Counter((r["report"], r["value"], r["count"]) for r in runs["audience"].rows.collect())
    grain = audience.audience_grain(direct, cookie_map, people)
    assert aud == Counter(tuple(r) for r in audience.audience_counts(grain).collect())
