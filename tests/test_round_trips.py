import datetime as dt
import json
import os
import uuid

from clickatlas.plans.people_queries import assign_person_ids, write_people_csv
from clickatlas.schemas import CLICK_FIELDS, PERSON, RECORD
from clickatlas.sources import tables, topics

# Made-up people for the test, with values that stress CSV quoting.
TRICKY_PEOPLE = [
    ("u1", "Ána", "O'Brien, Jr.", "1984-02-15", "Female", "a@example.com", "d1"),
    ("u2", ' "Quoted" ', "line\nbreak", " 1990-01-01", "  Male  ", "b@example.com", None),
    ("u3", "back\\slash", "", "", None, None, "d3"),
    ("u4", "x" * 3000, "semi;colon\ttab", "19xx", "F", "c@example.com", "d4"),
]


def test_person_ids_are_fresh_version_4_uuids(spark, root):
    people = tables.read_people(spark, root)
    fresh = assign_person_ids(people.drop("uuid")).cache()
    rows = fresh.collect()
    assert len(rows) == people.count()
    assert len({r["uuid"] for r in rows}) == len(rows)
    assert all(uuid.UUID(r["uuid"]).version == 4 and r["uuid"] == r["uuid"].lower() for r in rows)
    kept = [tuple(r)[1:] for r in people.select(*PERSON.fieldNames()).collect()]
    assert sorted(map(repr, kept)) == sorted(repr(tuple(r)[1:]) for r in rows)


def test_encoded_records_decode_to_the_stored_clicks(spark, root, scratch):
    clicks = tables.read_clicks(spark, root)
    records = topics.encode_records(clicks)
    path = os.path.join(scratch, "topic-" + uuid.uuid4().hex)
    topics.publish(records, "web-clicks", path=path)
    decoded = topics.decode_records(spark.read.schema(RECORD).parquet(path)).collect()
    stored = clicks.select(*CLICK_FIELDS, "landed_at").collect()
    for r in decoded[:2000]:
        assert list(json.loads(r["value"])) == list(CLICK_FIELDS)
        assert "\\/" not in r["value"]
    got = sorted(repr(tuple(json.loads(r["value"])[f] for f in CLICK_FIELDS)) for r in decoded)
    assert got == sorted(repr(tuple(r[f] for f in CLICK_FIELDS)) for r in stored)
    ms = sorted(r["sent_ms"] for r in decoded)
    epoch = dt.datetime(1970, 1, 1)
    assert ms == sorted(int((r["landed_at"] - epoch).total_seconds() * 1000) for r in stored)


def test_key_encoding_is_big_endian_twos_complement(spark):
    from clickatlas.functions.records import key_long, long_key
    values = [0, 1, 1600000000000, -1, -(2 ** 63), 2 ** 63 - 1]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = df.select("v", long_key("v").alias("k")).select("v", "k", key_long("k").alias("back")).collect()
    for r in got:
        assert bytes(r["k"]) == r["v"].to_bytes(8, "big", signed=True)
        assert r["back"] == r["v"]


def test_epoch_conversions_ignore_the_session_zone(spark):
    from clickatlas.functions.records import epoch_millis, from_epoch_millis
    # 02:15 on 2018-03-11 does not exist in Los Angeles: a daylight-saving gap.
    values = ["2018-03-11 02:15:37.116", "1969-12-31 23:59:59.999", "2016-06-01 12:00:00", "1900-01-01 00:00:00.5"]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(v,) for v in values], "t string").selectExpr("CAST(t AS TIMESTAMP_NTZ) AS ts")
            rows = df.select("ts", epoch_millis("ts").alias("ms")).select("ts", "ms", from_epoch_millis("ms")
                                                                          .alias("back")).collect()
            for r in rows:
                assert r["ms"] == round((r["ts"] - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
                assert r["back"] == r["ts"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
