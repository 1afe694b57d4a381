"""Visits, active visitors and traffic sources on small made-up clicks."""

from datetime import date, datetime

from clickatlas.operators import visits

from tests.conftest import counting_reads

CLICK = "url string, refererUrl string, cookie string, timestamp string"
DAY = "2016-02-28 "


def clicks(spark, *rows):
    return spark.createDataFrame(list(rows), CLICK)


def test_a_pause_of_exactly_the_limit_does_not_end_a_visit(spark):
    df = clicks(spark, ("p", "http://b.example/", "a", DAY + "10:00:00.0"), ("p", "http://a.example/", "a", DAY + "10:00:00.00"),
                ("q", None, "a", DAY + "10:30:00.000"), (None, None, "a", DAY + "11:00:00.001"), ("q", None, "A", DAY + "10:00:00.5"),
                ("q", None, None, DAY + "10:00:00.5"), ("q", None, "a", DAY + "10:00:00"), ("q", None, "a", "2016-02-30 10:00:00.0"))
    at = datetime(2016, 2, 28, 10)
    assert sorted(map(tuple, visits.visits(df).collect())) == [
        ("A", at.replace(microsecond=500_000), at.replace(microsecond=500_000), 1, 1, None),
        ("a", at, at.replace(minute=30), 3, 2, "a.example"),
        ("a", at.replace(hour=11, microsecond=1000), at.replace(hour=11, microsecond=1000), 1, 0, None)]
    assert visits.visits(df, pause_minutes=31).count() == 2


def test_visits_of_any_length_come_from_one_reading_of_the_clicks(spark):
    df, reads = counting_reads(clicks(
        spark, ("p", "http://b.example/", "a", DAY + "09:59:00.0"), ("q", None, "a", DAY + "10:01:00.0"), ("p", None, "a", DAY + "10:31:00.0"),
        ("p", None, "a", DAY + "10:31:00.0"), ("p", "http://c.example/", "a", DAY + "11:05:00.0"), ("q", None, "a", DAY + "11:06:00.0"),
        (None, None, "b", DAY + "10:01:00.0"), (None, None, "b", DAY + "10:01:00.0"), ("p", None, None, None)))
    at = datetime(2016, 2, 28)
    assert sorted(map(tuple, visits.visits(df).collect())) == [
        ("a", at.replace(hour=9, minute=59), at.replace(hour=10, minute=31), 4, 2, "b.example"),
        ("a", at.replace(hour=11, minute=5), at.replace(hour=11, minute=6), 2, 2, "c.example"),
        ("b", at.replace(hour=10, minute=1), at.replace(hour=10, minute=1), 2, 0, None)]
    assert reads.value == 9


def test_visitors_stay_active_for_a_month_and_count_once(spark):
    df = clicks(spark, *[("p", None, c, d) for c, d in (
        ("a", "2016-02-28"), ("a", "2016-02-28"), ("a", "2016-03-02"), ("b", "2016-03-02"), ("b", "2016-05-01"), (None, "2016-06-01"))])
    got = {r["day"]: tuple(r)[1:] for r in visits.active_visitors(df).collect()}
    assert got[date(2016, 2, 28)] == got[date(2016, 5, 1)] == (1, 1, 1)
    assert got[date(2016, 2, 29)] == (0, 1, 1) and got[date(2016, 3, 2)] == (2, 2, 2)
    assert got[date(2016, 3, 9)] == (0, 0, 2) and got[date(2016, 3, 31)] == (0, 0, 2)
    assert len(got) == 3 + 30 + 1 and date(2016, 4, 1) not in got


def test_direct_clicks_take_the_latest_outside_source(spark):
    own = "http://shop.example/x"
    df = clicks(spark, (own, None, "a", DAY + "09:00:00.0"), (own, "http://one.example/", "a", DAY + "10:00:00.0"),
                (own, "http://two.example/", "a", DAY + "10:00:00.0"), (own, "", "a", DAY + "10:00:00.0"),
                (own, own, "a", "2017-01-01 00:00:00.0"), (own, None, "b", DAY + "11:00:00.0"), (own, None, "a", None),
                (own, "http://two.example/", None, DAY + "08:00:00.0"))
    assert {tuple(r) for r in visits.traffic_sources(df).collect()} == {
        (None, 3, 0), ("one.example", 3, 2), ("two.example", 2, 0)}


def test_sources_pass_over_hours_from_one_shuffle_of_the_clicks(spark):
    df, reads = counting_reads(clicks(
        spark, ("p", None, "a", DAY + "09:10:00.0"), ("p", "http://one.example/", "a", DAY + "09:20:00.0"),
        ("p", "http://two.example/", "a", DAY + "09:40:00.0"), ("p", "http://own.example/", "a", DAY + "11:10:00.0"),
        ("p", "http://own.example/", "a", DAY + "11:10:00.0"), ("p", "http://one.example/", "a", DAY + "11:20:00.0"),
        ("p", None, "a", DAY + "11:30:00.0"), ("p", "", "a", DAY + "23:00:00.0"), ("p", None, None, DAY + "23:00:00.0"),
        ("p", None, None, None), ("p", "http://two.example/", None, None)))
    own = spark.createDataFrame([("own.example",), (None,)], "host string")
    assert {tuple(r) for r in visits.traffic_sources(df, own).collect()} == {
        (None, 3, 0), ("one.example", 4, 2), ("two.example", 4, 2)}
    # Once for the shuffle, and once for the clicks that need no order.
    assert reads.value == 2 * 11


def test_own_hosts_are_gathered_once(spark):
    df, reads = counting_reads(clicks(spark, ("http://own.example/p", "http://own.example/", "a", DAY + "09:10:00.0"), (None, "http://one.example/", "a", None)))
    assert {tuple(r) for r in visits.traffic_sources(df).collect()} == {(None, 1, 0), ("one.example", 1, 0)}
    # Once for the hosts, and twice for the sources.
    assert reads.value == 3 * 2


def test_no_clicks_give_no_rows(spark):
    none = clicks(spark)
    assert visits.visits(none).isEmpty() and visits.active_visitors(none).isEmpty() and visits.traffic_sources(none).isEmpty()
