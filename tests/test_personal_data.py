"""Profiles and erasure on small rows made up for the tests, and the laws that erasure keeps on stored tables."""

import json
from datetime import datetime

from clickatlas.operators import erasure, profiles
from clickatlas.plans import personal_queries, referrer_queries
from clickatlas.session import work_dir

from tests.conftest import counting_reads, duck_rows, rows_of, same_rows

DAY = "2016-05-01 "


def test_a_click_belongs_to_the_latest_owner_of_its_cookie(spark):
    cookie_map = spark.createDataFrame([
        ("c", "b@x", DAY + "10:00:00.0"), ("c", "a@x", DAY + "10:00:00.00"), ("c", "b@x", DAY + "10:30:00.0"), ("c", "b@x", DAY + "10:30:00.0"),
        ("c", None, DAY + "10:40:00.0"), ("c", "z@x", "soon"), ("C", "z@x", DAY + "09:00:00.0")], "cookie string, email string, timestamp string")
    clicks = spark.createDataFrame([
        ("c", DAY + "09:59:59.999", 1), ("c", DAY + "10:00:00.000", 1), ("c", DAY + "10:29:59.9", 2), ("c", DAY + "10:29:59.9", 2),
        ("c", DAY + "10:30:00.0", 3), ("c", "2017-01-01 00:00:00.0", None), ("c", "2017", 1), (None, DAY + "11:00:00.0", 1)],
        "cookie string, timestamp string, geoname_id long")
    people = spark.createDataFrame([("1", "a@x"), ("2", "a@x"), ("3", "b@x"), ("4", None), ("5", "z@x")], "uuid string, email string")
    locations = spark.createDataFrame([(1, "FR"), (2, "DE"), (2, "DE"), (2, "AT"), (3, None)], "geoname_id int, country_iso_code string")
    owned = profiles.clicks_per_owner(clicks, profiles.timed_mappings(cookie_map))
    got = {r[0]: tuple(r)[1:] for r in profiles.profiles(people, owned, locations).collect()}
    first = (3, datetime(2016, 5, 1, 10), datetime(2016, 5, 1, 10, 29, 59, 900_000), "AT")
    assert got == {"1": first, "2": first, "3": (2, datetime(2016, 5, 1, 10, 30), datetime(2017, 1, 1), None),
                   "4": (0, None, None, None), "5": (0, None, None, None)}


def test_profiles_read_clicks_and_their_owners_once(spark):
    cookie_map = spark.createDataFrame([("c", "a@x", DAY + "10:00:00.0"), ("c", "b@x", DAY + "12:00:00.0"), ("d", "a@x", DAY + "10:00:00.0")],
                                       "cookie string, email string, timestamp string")
    clicks, clicks_read = counting_reads(spark.createDataFrame(
        [("c", DAY + "10:00:00.0", None), ("c", DAY + "11:30:00.0", 2), ("c", DAY + "11:30:00.0", 2), ("c", DAY + "12:00:00.0", None),
         ("d", DAY + "10:00:00.0", 1), ("e", DAY + "10:00:00.0", 1), (None, None, None)], "cookie string, timestamp string, geoname_id long"))
    owned = profiles.clicks_per_owner(clicks, profiles.timed_mappings(cookie_map)).collect()
    ten, half_past, noon = datetime(2016, 5, 1, 10), datetime(2016, 5, 1, 11, 30), datetime(2016, 5, 1, 12)
    assert set(map(tuple, owned)) == {("a@x", None, 1, ten, ten), ("a@x", 2, 2, half_past, half_past), ("a@x", 1, 1, ten, ten),
                                      ("b@x", None, 1, noon, noon)}
    assert len(owned) == 4 and clicks_read.value == 7

    owned, owned_read = counting_reads(spark.createDataFrame(
        owned, "email string, geoname_id long, clicks long, first_click timestamp_ntz, last_click timestamp_ntz"))
    people = spark.createDataFrame([("1", "a@x"), ("2", "b@x"), ("3", None)], "uuid string, email string")
    locations = spark.createDataFrame([(1, "FR"), (2, "FR"), (2, "DE"), (2, "DE"), (2, None)], "geoname_id int, country_iso_code string")
    assert {tuple(r) for r in profiles.profiles(people, owned, locations).collect()} == {
        ("1", 4, ten, half_past, "FR"), ("2", 1, noon, noon, None), ("3", 0, None, None, None)}
    assert owned_read.value == 4


def test_forgotten_cookies_leave_landed_lines(spark):
    kept = ['{"cookie":"stays","ip":"1.1.1.1"}', "", None, "null", '{"url":"gone","ip":"1.1.1.1"}', '{"cookie":"GONE"}']
    cleared = {
        '{"url":"u?\\"cookie\\":\\"gone\\"", "cookie" : "gone","n":1,"ip":"1.1.1.1"}': '{"url":"u?\\"cookie\\":\\"gone\\"", "cookie" : null,"n":1,"ip":null}',
        '{"cookie":"gone","url":"a","ip":"1.1.': '{"cookie":null,"url":"a","ip":null',
        '{"cookie":"go\\u006ee","ip":null}': '{"cookie":null,"ip":null}',
        '{"c\\u006fokie":"gone","url":"a","ip":7}': '{"url":"a"}',
    }
    lines = spark.createDataFrame([(t,) for t in [*kept, *cleared]], "line string")
    got = [r[0] for r in erasure.clear_lines(lines, spark.createDataFrame([("gone",)], "cookie string")).collect()]
    assert sorted(map(str, got)) == sorted(map(str, [*kept, *cleared.values()]))


def test_erasure_keeps_its_laws(spark, small_root):
    out = work_dir(spark, "test-erased")
    clicks = personal_queries.personal_data_erasure(spark, small_root, out)
    forgotten = {r[0] for r in duck_rows(small_root, (
        "SELECT cookie FROM cookie_emails WHERE email NOT IN (SELECT email FROM people WHERE email IS NOT NULL)"))}
    assert forgotten and not forgotten & {r[0] for r in clicks.select("cookie").collect()}
    assert not forgotten & {r["cookie"] for r in spark.read.parquet(f"{out}/cookie_emails.parquet").collect()}
    lines = [r["line"] for r in spark.read.parquet(f"{out}/landed_lines.parquet").collect()]
    assert len(lines) == spark.read.parquet(f"{small_root}/landed_lines.parquet").count()
    assert not [line for line in lines if any(f'"{c}"' in line for c in forgotten)]
    for counts in (referrer_queries.referrer_daily_counts, referrer_queries.landed_referrer_counts):
        assert same_rows(rows_of(counts(spark, out)), rows_of(counts(spark, small_root)))
    assert same_rows(rows_of(personal_queries.personal_data_erasure(spark, out)), rows_of(clicks))


def test_named_people_are_forgotten_with_all_their_cookies(spark, small_root):
    person = spark.read.parquet(f"{small_root}/cookie_emails.parquet").join(
        spark.read.parquet(f"{small_root}/people.parquet"), "email").select("email", "cookie").first()
    out = work_dir(spark, "test-erased")
    clicks = personal_queries.personal_data_erasure(spark, small_root, out, spark.createDataFrame([(person["email"],)], "who string"))
    assert clicks.where(clicks["cookie"] == person["cookie"]).isEmpty()
    for table in ("people", "cookie_emails"):
        left = spark.read.parquet(f"{out}/{table}.parquet")
        assert not left.isEmpty() and left.where(left["email"] == person["email"]).isEmpty()
    assert json.dumps(person["cookie"]) not in str([r["line"] for r in spark.read.parquet(f"{out}/landed_lines.parquet").collect()])
