"""The report jobs: count all landed clicks and append stamped reports.

* geography: locate clicks by longest-prefix match, attach locations, count
  per continent, country and city, append to three report tables;
* referrers: count per referrer host and day, append to the referrer table;
* audience: link clicks to people, count per gender and birth year, check
  the totals, append to two report tables;
* landed reports: all three from landed JSON-lines batches, decoded once.

Each job aggregates once at its finest grain, checkpoints that small table,
and derives every report from it, so the clicks are read once per run. The
audience job reads their cookies once more to check its totals.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickatlas.operators import audience, geography
from clickatlas.operators.blocks import usable_blocks
from clickatlas.operators.prefix_join import longest_prefix_join
from clickatlas.operators.referrers import referrer_daily_counts
from clickatlas.schemas import CLICK, GEOGRAPHY_REPORTS, REFERRER_REPORT, audience_report_schema, geography_report_schema
from clickatlas.session import ensure_checkpoint_dir, work_dir
from clickatlas.sources import tables
from clickatlas.sources.json_lines import decode_lenient, read_landed_text
from clickatlas.sources.reports import ReportStore, stamp

GENDER_REPORT, YEAR_REPORT = audience_report_schema("gender"), audience_report_schema("year")


@dataclass
class RunResult:
    """What a job wrote, and the checks it made along the way."""

    rows: DataFrame
    checks: dict = field(default_factory=dict)


def _now() -> dt.datetime:
    """The run stamp: the current UTC time to the second, zone-free."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def run_geography(clicks: DataFrame, blocks: DataFrame, locations: DataFrame, store: ReportStore,
                  run_at: dt.datetime | None = None) -> RunResult:
    """Locate, count and append the continent, country and city reports, all with one stamp.

    The row counts before and after the location join are observed while the
    clicks are counted; a difference shows repeated location ids.
    """
    spark = clicks.sparkSession
    ensure_checkpoint_dir(spark)
    run_at = run_at or _now()
    observed = Observation("clicks")
    located_ids = longest_prefix_join(clicks, usable_blocks(blocks)).observe(
        observed, F.count(F.lit(1)).alias("rows_before"))
    grain = geography.location_grain_counts(geography.geoname_counts(located_ids), locations)
    grain = grain.checkpoint(eager=True)
    rows_after = grain.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    rows_before = observed.get["rows_before"]
    written = []
    for report, name in GEOGRAPHY_REPORTS.items():
        rows = stamp(geography.counts_by(grain, name), "last_modified_time", run_at).checkpoint(eager=True)
        schema = geography_report_schema(name)
        first = store.append(report, rows, schema, deterministic=True)
        written.append(store.appended(report, schema, first).select(
            F.lit(report).alias("report"), F.col(name).alias("name"), "count", "last_modified_time"))
    result = written[0].unionByName(written[1]).unionByName(written[2])
    return RunResult(result, {"rows_before": rows_before, "rows_after": rows_after,
                              "ok": rows_before == rows_after})


def run_referrers(clicks: DataFrame, store: ReportStore) -> RunResult:
    """Count clicks per referrer host and day and append them; the table has no run stamp."""
    counts = referrer_daily_counts(clicks)
    rows = counts.select("referrer_host", "count", F.col("dtime").cast("timestamp_ntz").alias("dtime"))
    first = store.append("urlcount", rows, REFERRER_REPORT)
    stored = store.appended("urlcount", REFERRER_REPORT, first)
    return RunResult(stored.select("referrer_host", F.col("dtime").cast("date").alias("dtime"),
                                   F.col("count").cast("long").alias("count")))


def run_audience(clicks: DataFrame, cookie_map: DataFrame, people: DataFrame, store: ReportStore,
                 run_at: dt.datetime | None = None) -> RunResult:
    """Count identified click rows per gender and per birth year, check the sums, append both."""
    spark = clicks.sparkSession
    ensure_checkpoint_dir(spark)
    run_at = run_at or _now()
    grain = audience.audience_grain(clicks, cookie_map, people).checkpoint(eager=True)
    joined_rows = audience.identified_rows(clicks, cookie_map, people).first()[0]
    checks = {"joined_rows": joined_rows}
    firsts = {}
    for report, column, schema in (("gender", "gender", GENDER_REPORT), ("birthDate", "year", YEAR_REPORT)):
        rows = audience.counts_by(grain, column).checkpoint(eager=True)
        total = rows.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
        checks[f"{column}_total"] = total
        if total != joined_rows:
            raise RuntimeError(f"{column} report sums to {total}, not {joined_rows} joined rows")
        firsts[report] = store.append(report, stamp(rows, "date_and_time", run_at), schema, deterministic=True)
    gender = store.appended("gender", GENDER_REPORT, firsts["gender"]).select(
        F.lit("gender").alias("report"), F.col("gender").alias("value"), "count", "date_and_time")
    year = store.appended("birthDate", YEAR_REPORT, firsts["birthDate"]).select(
        F.lit("year").alias("report"), F.col("year").alias("value"), "count", "date_and_time")
    return RunResult(gender.unionByName(year), checks)


def geography_report(spark: SparkSession, root: str, run_at: dt.datetime | None = None,
                     store_root: str | None = None) -> DataFrame:
    """Locate every stored click and append stamped continent, country and city reports."""
    store = ReportStore(spark, store_root or work_dir(spark, "reports"))
    run = run_geography(tables.read_clicks(spark, root), tables.read_blocks(spark, root),
                        tables.read_locations(spark, root), store, run_at)
    return run.rows


def referrer_report(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Count every stored click per referrer host and day and append to the referrer table."""
    store = ReportStore(spark, store_root or work_dir(spark, "reports"))
    return run_referrers(tables.read_clicks(spark, root), store).rows


def audience_report(spark: SparkSession, root: str, run_at: dt.datetime | None = None,
                    store_root: str | None = None) -> DataFrame:
    """Link clicks to people and append the gender and birth-year reports."""
    store = ReportStore(spark, store_root or work_dir(spark, "reports"))
    run = run_audience(tables.read_clicks(spark, root), tables.read_cookie_map(spark, root),
                       tables.read_people(spark, root), store, run_at)
    return run.rows


def append_continent_report(clicks: DataFrame, blocks: DataFrame, locations: DataFrame, store: ReportStore,
                            run_at: dt.datetime) -> DataFrame:
    """Append one stamped continent report to a stored continent history and read it all back."""
    ensure_checkpoint_dir(clicks.sparkSession)
    located_ids = longest_prefix_join(clicks, usable_blocks(blocks))
    grain = geography.location_grain_counts(geography.geoname_counts(located_ids), locations)
    rows = stamp(geography.counts_by(grain, "continent_name"), "last_modified_time", run_at)
    schema = geography_report_schema("continent_name")
    store.append("continent", rows, schema)
    return store.read("continent", schema)


def run_landed_reports(spark: SparkSession, landed: str, blocks: DataFrame, locations: DataFrame,
                       cookie_map: DataFrame, people: DataFrame, store: ReportStore,
                       run_at: dt.datetime | None = None) -> dict[str, RunResult]:
    """All reports from landed JSON-lines batches: decode once, then the three jobs with one stamp.

    ``landed`` names the landing sink's root or a glob over batch folders. The
    typed clicks are written as a table, so the three jobs read only the columns
    that they need, without decoding the text again.
    """
    run_at = run_at or _now()
    typed = work_dir(spark, "landed-clicks")
    decode_lenient(read_landed_text(spark, landed)).write.parquet(typed)
    clicks = spark.read.schema(CLICK).parquet(typed)
    return {
        "geography": run_geography(clicks, blocks, locations, store, run_at),
        "referrers": run_referrers(clicks, store),
        "audience": run_audience(clicks, cookie_map, people, store, run_at),
    }


def append_referrer_report(clicks: DataFrame, store: ReportStore) -> DataFrame:
    """Append one referrer report to a stored referrer history and read the whole history back.

    Stored rows keep their ids and 32-bit counts; new rows get ids after the
    largest stored one and 64-bit counts, read back as one 64-bit column.
    """
    run_referrers(clicks, store)
    return store.read("urlcount", REFERRER_REPORT)
