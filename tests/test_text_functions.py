import datetime as dt

from clickatlas.functions.text import birth_year, click_day, referrer_host

HOST_CASES = [
    ("https://a.com/x/y?z=1", "a.com"),
    ("a.com/x", "a.com"),
    ("a.com", "a.com"),
    ("http://www.a.com/", "www.a.com"),
    ("a.com?x=1", "a.com?x=1"),
    ("https://a.com", "https:"),
    ("ftp://a.com/x", "ftp:"),
    ("HTTP://A.com/x", "HTTP:"),
    ("http://u@A.com:8080/x", "u@A.com:8080"),
    ("http://a.com?q=/x", "a.com?q="),
    ("/x", ""),
    ("", ""),
    (None, None),
    (" https://a.example/x", " https:"),
    ("android-app://com.example/x", "android-app:"),
    ("https:///x", ""),
]


def test_referrer_host_follows_the_slash_rule(spark):
    df = spark.createDataFrame(HOST_CASES, "url string, expected string")
    got = df.select("url", "expected", referrer_host("url").alias("host")).collect()
    for row in got:
        assert row["host"] == row["expected"], row


DAY_CASES = [
    ("2016-03-04 05:06:07.12", dt.date(2016, 3, 4)),
    ("2016-03-04T05:06:07Z", dt.date(2016, 3, 4)),
    ("2017-02-30 00:00:00.0", None),
    ("31/12/2016 10:00", None),
    ("1457000000000", None),
    ("NaN", None),
    ("2016-03-0", None),
    ("", None),
    (None, None),
    ("0000-01-01 00:00:00", None),
    ("2016-3-04 05:06:07", None),
    ("2016-02-29", dt.date(2016, 2, 29)),
]


def test_click_day_is_the_first_ten_characters_as_a_date(spark):
    df = spark.createDataFrame(DAY_CASES, "ts string, expected date")
    for row in df.select("ts", "expected", click_day("ts").alias("day")).collect():
        assert row["day"] == row["expected"], row


def test_birth_year_is_an_unvalidated_slice(spark):
    cases = [("1984-02-15", "1984"), ("15/02/1984", "15/0"), (" 1984-02-15", " 198"), ("", ""), (None, None),
             ("19xx", "19xx"), ("84", "84")]
    df = spark.createDataFrame(cases, "b string, expected string")
    for row in df.select("expected", birth_year("b").alias("year")).collect():
        assert row["year"] == row["expected"]
