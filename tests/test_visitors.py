"""Visitors, retention and audience by country on small made-up rows, next to a plain union-find."""

import random
from collections import defaultdict

from clickatlas.operators import visitors
from clickatlas.plans import audience_queries, visitor_queries


def lowest_of(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in parent}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    names = [f"n{i:03}" for i in range(200)]
    rng.shuffle(names)
    chain = list(zip(names[:60], names[1:60]))
    star = [("zz", n) for n in names[60:90]]
    loose = [(rng.choice(names[90:]), rng.choice(names[90:])) for _ in range(70)]
    links = chain + star + loose + chain[:5] + [(None, "n001"), ("n002", None)]
    got = {r["node"]: r["lowest"] for r in visitors.smallest_reachable(spark.createDataFrame(links, "a string, b string")).collect()}
    want = lowest_of((a, b) for a, b in links if a is not None and b is not None and a != b)
    assert got == want


def test_visitors_join_cookies_and_emails(spark):
    # Made-up mappings: a, b and c hang together by two emails, B differs from b by case only, d has no email.
    mapped = [("b", "x@m", None), ("a", "x@m", None), ("a", "y@m", None), ("c", "y@m", None), ("c", "y@m", None),
              ("B", "X@m", None), ("d", None, None), (None, "x@m", None)]
    people = [("x@m",), ("x@m",), ("y@m",), (None,)]
    clicks = [("a",), ("a",), ("c",), ("d",), (None,), ("other",)]
    got = visitors.resolve_visitors(spark.createDataFrame(mapped, "cookie string, email string, timestamp string"),
                                    spark.createDataFrame(people, "email string"), spark.createDataFrame(clicks, "cookie string"))
    assert {tuple(r) for r in got.collect()} == {("a", 3, 2, 3, 3), ("B", 1, 1, 0, 0), ("d", 1, 0, 0, 1)}


def test_empty_tables_have_no_visitors(spark):
    none = spark.createDataFrame([], "cookie string, email string, timestamp string")
    assert visitors.resolve_visitors(none, none.select("email"), none.select("cookie")).isEmpty()
    assert visitors.retention(none).isEmpty()


def test_retention_of_made_up_clicks(spark):
    rows = [("a", "2014-12-31 10:00:00"), ("a", "2015-01-01 10:00:00"), ("a", "2015-01-02 10:00:00"), ("b", "2014-12-01"),
            ("b", "not a day"), (None, "2014-12-01"), ("c", None)]
    got = visitors.retention(spark.createDataFrame(rows, "cookie string, timestamp string")).collect()
    assert {(str(r[0]), r[1], r[2]) for r in got} == {("2014-12-01", 0, 2), ("2014-12-01", 1, 1)}


def test_countries_add_up_to_the_audience_reports(spark, root):
    located = visitor_queries.audience_by_country(spark, root).collect()
    repeated = spark.read.parquet(f"{root}/geo_locations.parquet").groupBy("geoname_id").count().where("count > 1").count()
    sums = defaultdict(int)
    for r in located:
        sums[r["gender"]] += r["count"]
    plain = {r["gender"]: r["count"] for r in audience_queries.gender_counts(spark, root).collect()}
    assert sums.keys() == plain.keys()
    assert all(sums[g] >= n for g, n in plain.items()) and (repeated or sums == plain)
