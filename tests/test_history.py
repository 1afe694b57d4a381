import datetime as dt

from pyspark.sql import functions as F

from clickatlas.functions.labels import COUNTRY_THRESHOLDS, band
from clickatlas.operators import history

T1, T2 = dt.datetime(2020, 1, 1, 10), dt.datetime(2020, 1, 1, 11)


def _runs(spark):
    rows = [(1, "X", 10, T1), (2, "Y", 5, T1), (3, None, 7, T1), (4, "X", 12, T2), (5, "Y", 3, T2), (6, None, 9, T2)]
    return spark.createDataFrame(rows, "id long, name string, count long, last_modified_time timestamp_ntz")


def test_peaks_shares_top_rows_and_current_values(spark):
    runs = _runs(spark)
    lo, hi = history.default_range(runs)
    assert (lo, hi) == (T2 - dt.timedelta(hours=6), T2)
    assert {r["metric"]: r["count"] for r in history.peaks(runs, "name", lo, hi).collect()} == {"X": 12, "Y": 5}
    shares = {r["metric"]: (r["count"], r["share"]) for r in history.shares(runs, "name", lo, hi).collect()}
    assert shares == {"X": (22, 22 / 30), "Y": (8, 8 / 30)}
    top = history.top_rows(runs, "name", lo, hi, n=2).collect()
    assert [(r["metric"], r["count"]) for r in top] == [("X", 12), ("X", 10)]
    all_rows = history.top_rows(runs, "name", lo, hi, n=10)
    current = {r["metric"]: r["count"] for r in history.current_values(all_rows).collect()}
    assert current == {"X": 12, "Y": 3}


def test_series_keeps_repeats_in_time_order(spark):
    runs = _runs(spark).unionByName(_runs(spark))
    series = history.report_series(runs, "name", T1, T2).collect()
    assert len(series) == 8
    assert [(r["time"], r["metric"]) for r in series] == sorted((r["time"], r["metric"]) for r in series)


def test_duplicate_runs(spark):
    runs = _runs(spark).unionByName(_runs(spark).where(F.col("last_modified_time") == T1))
    got = history.duplicate_runs(runs, "country", "name").collect()
    assert [(r["last_modified_time"], r["rows"], r["groups"]) for r in got] == [(T1, 6, 3)]


def test_band_counts_thresholds_reached(spark):
    df = spark.createDataFrame([(c,) for c in [0, 4, 5, 49, 50, 500, 4999, 5000, 10 ** 9]], "count long")
    assert [r["b"] for r in df.select(band("count", COUNTRY_THRESHOLDS).alias("b")).collect()] == \
        [0, 0, 1, 1, 2, 3, 3, 4, 4]
