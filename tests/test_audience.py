from collections import Counter

from clickatlas.operators import audience


def _worked_example(spark):
    clicks = spark.createDataFrame(
        [(c,) for c in ["c1", "c1", "c2", "c3", "c4", None]], "cookie string")
    clicks = clicks.selectExpr("'u' AS url", "'r' AS refererUrl", "cookie", "'t' AS timestamp", "'ip' AS ip",
                               "TIMESTAMP_NTZ'2020-01-01 00:00:00' AS landed_at")
    cookie_map = spark.createDataFrame([("c1", "a", "t1"), ("c2", "a", "t2"), ("c2", "b", "t3"), ("c3", "z", "t4")],
                                       "cookie string, email string, timestamp string")
    people = spark.createDataFrame([("p1", "F1", "L1", "1984-02-15", "Female", "a", "d1"),
                                    ("p2", "F2", "L2", None, None, "b", None)],
                                   "uuid string, firstName string, lastName string, birthDate string, "
                                   "gender string, email string, deviceID string")
    return clicks, cookie_map, people


def test_identity_joins_worked_example(spark):
    clicks, cookie_map, people = _worked_example(spark)
    assert audience.identified_clicks(clicks, cookie_map, people).count() == 4
    grain = audience.audience_grain(clicks, cookie_map, people)
    gender = {r["gender"]: r["count"] for r in audience.counts_by(grain, "gender").collect()}
    year = {r["year"]: r["count"] for r in audience.counts_by(grain, "year").collect()}
    assert gender == {"Female": 3, None: 1}
    assert year == {"1984": 3, None: 1}


def test_counts_from_cookie_totals_equal_row_level_counts(spark, root):
    from clickatlas.sources import tables
    clicks, cookie_map, people = (tables.read_clicks(spark, root), tables.read_cookie_map(spark, root),
                                  tables.read_people(spark, root))
    rows = audience.identified_clicks(clicks, cookie_map, people)
    direct = Counter({r["gender"]: r["count"] for r in rows.groupBy("gender").count().collect()})
    grain = audience.audience_grain(clicks, cookie_map, people)
    assert direct == Counter({r["gender"]: r["count"] for r in audience.counts_by(grain, "gender").collect()})


def test_cookie_fanout_counts_mappings_and_clicks(spark):
    clicks, cookie_map, _ = _worked_example(spark)
    got = {r["cookie"]: (r["mappings"], r["emails"], r["clicks"])
           for r in audience.cookie_fanout(clicks, cookie_map).collect()}
    assert got == {"c2": (2, 2, 1)}
