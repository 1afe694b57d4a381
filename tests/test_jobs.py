import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from clickatlas.plans import history_queries, jobs, referrer_queries
from clickatlas.schemas import geography_report_schema
from clickatlas.sources import tables
from clickatlas.sources.reports import ReportStore

AT1, AT2 = dt.datetime(2030, 1, 1, 0, 0, 0), dt.datetime(2030, 1, 2, 0, 0, 0)


def test_geography_job_records_audit_and_appends_runs(spark, small_root, scratch):
    store = ReportStore(spark, os.path.join(scratch, "reports-" + uuid.uuid4().hex))
    args = (tables.read_clicks(spark, small_root), tables.read_blocks(spark, small_root),
            tables.read_locations(spark, small_root), store)
    first = jobs.run_geography(*args, run_at=AT1)
    clicks = tables.read_clicks(spark, small_root).count()
    assert first.checks["rows_before"] == clicks
    assert first.checks["rows_after"] >= clicks
    for report in ("continent", "country", "city"):
        part = first.rows.where(F.col("report") == report)
        assert part.agg(F.sum("count")).first()[0] == first.checks["rows_after"]
    jobs.run_geography(*args, run_at=AT2)
    continent = store.read("continent", geography_report_schema("continent_name")).collect()
    stamps = {r["last_modified_time"] for r in continent}
    assert stamps == {AT1, AT2}
    ids = [r["id"] for r in continent]
    assert len(set(ids)) == len(ids)
    first_ids = [r["id"] for r in continent if r["last_modified_time"] == AT1]
    second_ids = [r["id"] for r in continent if r["last_modified_time"] == AT2]
    assert max(first_ids) < min(second_ids)


def test_audience_job_checks_totals(spark, small_root, scratch):
    store = ReportStore(spark, os.path.join(scratch, "reports-" + uuid.uuid4().hex))
    run = jobs.run_audience(tables.read_clicks(spark, small_root), tables.read_cookie_map(spark, small_root),
                            tables.read_people(spark, small_root), store, run_at=AT1)
    assert run.checks["gender_total"] == run.checks["year_total"] == run.checks["joined_rows"]
    assert {r["date_and_time"] for r in run.rows.collect()} == {AT1}


def test_a_second_referrer_run_returns_only_its_own_rows(spark, small_root, scratch):
    store = ReportStore(spark, os.path.join(scratch, "reports-" + uuid.uuid4().hex))
    clicks = tables.read_clicks(spark, small_root)
    first = jobs.run_referrers(clicks, store).rows.count()
    second = jobs.run_referrers(clicks, store).rows.count()
    assert first == second > 0
    assert store.read("urlcount", jobs.REFERRER_REPORT).count() == 2 * first


def test_dashboards_read_what_the_jobs_wrote(spark, small_root, scratch):
    store = ReportStore(spark, os.path.join(scratch, "reports-" + uuid.uuid4().hex))
    clicks = tables.read_clicks(spark, small_root)
    run = jobs.run_geography(clicks, tables.read_blocks(spark, small_root), tables.read_locations(spark, small_root),
                             store, run_at=AT1)
    jobs.run_referrers(clicks, store)
    written = {(r["report"], r["name"]): r["count"] for r in run.rows.where("name is not null").collect()}
    for query, report in ((history_queries.continent_shares, "continent"), (history_queries.country_peaks, "country")):
        got = {(report, r["metric"]): r["count"] for r in query(spark, store).collect()}
        assert got == {k: n for k, n in written.items() if k[0] == report}
    cities = [r["count"] for r in history_queries.top_cities(spark, store).collect()]
    assert cities == sorted((n for (report, _), n in written.items() if report == "city"), reverse=True)[:10]
    got = [(r["metric"], r["count"]) for r in referrer_queries.top_referrers(spark, store).collect()]
    direct = referrer_queries.top_referrers_from_clicks(spark, small_root).collect()
    assert got == [(r["metric"], r["count"]) for r in direct]
