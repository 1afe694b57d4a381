"""Jobs that must not count anything twice: a second run, an interrupted one and repeated batches."""

import datetime as dt
import json

import pytest

from clickatlas.operators.upkeep import mark_copies
from clickatlas.plans import upkeep_queries
from clickatlas.plans.jobs import geography_report
from clickatlas.schemas import GEOGRAPHY_REPORTS
from clickatlas.session import work_dir
from clickatlas.sources import click_table
from clickatlas.sources.click_table import ClickTable, ReferrerCounts
from clickatlas.sources.reports import ReportStore

from tests.conftest import rows_of


def lines(spark, batches):
    """Made-up landed batches: each page name becomes one JSON line."""
    rows = [(batch, json.dumps({"url": page}) if page else page) for batch, pages in batches.items() for page in pages]
    return spark.createDataFrame(rows, "batch string, line string")


def urls(table):
    return sorted(r["url"] for r in table.clicks().collect())


def test_a_batch_is_loaded_once(spark):
    table = ClickTable(spark, work_dir(spark, "test-clicks"))
    first = {"stream-2000": ["b", "a", "a"], "stream-1000": ["a", "b", "a"], "stream-3000": ["a", "b", ""]}
    assert table.load(lines(spark, first)) == 2
    assert urls(table) == ["a", "a", "a", "b", "b"]
    assert {r["landed_at"] for r in table.clicks().collect()} == {dt.datetime(1970, 1, 1, 0, 0, 1), dt.datetime(1970, 1, 1, 0, 0, 3)}
    assert table.load(lines(spark, first)) == 0
    again = first | {"stream-9000": ["a", "a", "b"], "other": ["c"]}
    assert table.load(lines(spark, again)) == 1
    assert urls(table) == ["a", "a", "a", "b", "b", "c"]
    assert [r["landed_at"] for r in table.clicks().where("url = 'c'").collect()] == [None]


def test_an_interrupted_load_is_taken_up_again(spark, monkeypatch):
    table = ClickTable(spark, work_dir(spark, "test-clicks"))
    batches = lines(spark, {"stream-1": ["a"], "stream-2": ["b"]})
    monkeypatch.setattr(click_table, "landing_time", lambda batch: click_table.F.raise_error(click_table.F.lit("lost")))
    with pytest.raises(Exception, match="lost"):
        table.load(batches)
    monkeypatch.undo()
    assert urls(table) == []
    assert table.load(batches) == 2 and urls(table) == ["a", "b"]


def test_counts_are_the_same_however_the_batches_are_split(spark, small_root, monkeypatch):
    landed = spark.read.parquet(f"{small_root}/landed_lines.parquet").select("batch", "line")
    names = sorted(r[0] for r in landed.select("batch").distinct().collect())
    whole, parts = (ReferrerCounts(spark, work_dir(spark, "test-counts")) for _ in range(2))
    whole.update(landed)
    parts.update(landed.where(landed["batch"] < names[len(names) // 2]))
    with monkeypatch.context() as broken:
        broken.setattr(click_table, "click_day", lambda text: click_table.F.raise_error(click_table.F.lit("lost")).cast("date"))
        with pytest.raises(Exception, match="lost"):
            parts.update(landed)
    parts.update(landed)
    expected = sorted(rows_of(whole.counts()), key=str)
    assert expected and sorted(rows_of(parts.counts()), key=str) == expected
    assert parts.update(landed) == 0 and sorted(rows_of(parts.counts()), key=str) == expected


def test_odd_batch_names_have_no_landing_time(spark):
    names = ["stream-86400123", "stream-", "stream-12x", "Stream-12", "stream-99999999999999999999", "stream-999999999999999999"]
    df = spark.createDataFrame([(n,) for n in names], "batch string")
    got = [r[0] for r in df.select(click_table.landing_time("batch")).collect()]
    assert got == [dt.datetime(1970, 1, 2, 0, 0, 0, 123000)] + [None] * 5


def test_repairing_twice_changes_nothing(spark, root):
    store = ReportStore(spark, work_dir(spark, "test-repair"))
    kept = rows_of(upkeep_queries.report_history_repair(spark, root, store.root))
    read = {report: spark.read.parquet(store.path(report)) for report in upkeep_queries.HISTORIES}
    again = rows_of(upkeep_queries.repair_histories(read, ReportStore(spark, work_dir(spark, "test-repair"))))
    assert sorted(map(str, again)) == sorted(map(str, kept))
    for report, (name, stamp) in upkeep_queries.HISTORIES.items():
        stored = rows_of(spark.read.parquet(f"{root}/{report}.parquet").select("id", name, "count", stamp))
        parts = [rows_of(spark.read.parquet(store.path(t)).select("id", name, "count", stamp)) for t in (report, f"{report}_surplus")]
        assert sorted(map(str, parts[0] + parts[1])) == sorted(map(str, stored))


def test_rows_with_different_counts_are_copies_too(spark):
    rows = [(1, None, 5, "t"), (2, None, 6, "t"), (3, "a", 5, "t"), (4, "a", 5, "u"), (5, "A", 5, "t")]
    df = mark_copies(spark.createDataFrame(rows, "id long, name string, count long, at string"), "name", "at")
    assert {r["id"] for r in df.where("surplus").collect()} == {2}


def test_the_last_monthly_run_equals_the_report_and_no_count_falls(spark, root):
    history = upkeep_queries.geography_backfill(spark, root).collect()
    last = max(r["last_modified_time"] for r in history)
    report = {(r["report"], r["name"]): r["count"] for r in geography_report(spark, root).collect()}
    assert {(r["report"], r["name"]): r["count"] for r in history if r["last_modified_time"] == last} == report
    runs = {}
    for r in sorted(history, key=lambda r: r["last_modified_time"]):
        assert r["report"] in GEOGRAPHY_REPORTS and r["last_modified_time"].day == 1
        before = runs.get((r["report"], r["name"]))
        if before:
            months = (r["last_modified_time"].year - before[0].year) * 12 + r["last_modified_time"].month - before[0].month
            assert months == 1 and r["count"] >= before[1]
        runs[r["report"], r["name"]] = (r["last_modified_time"], r["count"])
