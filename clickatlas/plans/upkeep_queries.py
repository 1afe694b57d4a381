"""Jobs that keep the stored data right: each batch loaded once, history rebuilt, repeated runs set aside.

None of them changes or removes stored rows. Each writes new tables, so a job that is
interrupted loses nothing and can run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickatlas.operators.upkeep import mark_copies, monthly_history
from clickatlas.plans.geography_queries import click_geonames_of
from clickatlas.plans.sql_fragments import LOCATED_CLICKS, day_sql, decoded_clicks_sql, host_sql
from clickatlas.schemas import GEOGRAPHY_REPORTS, audience_report_schema, geography_report_schema
from clickatlas.session import work_dir
from clickatlas.sources import tables
from clickatlas.sources.click_table import ClickTable, ReferrerCounts
from clickatlas.sources.reports import ReportStore

# Name and time column of every stored history with a run stamp.
HISTORIES = {**{report: (name, "last_modified_time") for report, name in GEOGRAPHY_REPORTS.items()},
             "gender": ("gender", "date_and_time"), "birth_date": ("year", "date_and_time")}


def landed_click_load(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Load landed batches into a typed click table, each once, and return the clicks of the table.

    With the ``table_root`` of an earlier load, only batches that are new to it are added.
    """
    table = ClickTable(spark, table_root or work_dir(spark, "clicks"))
    table.load(tables.read_landed_lines(spark, root))
    return table.clicks()


LANDED_CLICK_LOAD_SQL = (
    "WITH b AS (SELECT batch, list_sort(list(line)) AS content FROM landed_lines GROUP BY batch), "
    "f AS (SELECT min(batch) AS batch FROM b GROUP BY content) "
    "SELECT url, refererUrl, cookie, timestamp, ip, CASE WHEN regexp_full_match(batch, 'stream-[0-9]+') "
    "THEN epoch_ms(TRY_CAST(substr(batch, 8) AS BIGINT)) END AS landed_at FROM ("
    + decoded_clicks_sql("SELECT batch, line FROM landed_lines JOIN f USING (batch)", skip_blank=True, keep="batch") + ")"
)


def referrer_counts_upkeep(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Bring the stored clicks per referrer host and day up to date from newly landed batches, and return them.

    With the ``table_root`` of an earlier run, only batches that are new to it are read.
    """
    table = ReferrerCounts(spark, table_root or work_dir(spark, "referrer-counts"))
    table.update(tables.read_landed_lines(spark, root))
    return table.counts()


REFERRER_COUNTS_UPKEEP_SQL = (
    "WITH b AS (SELECT batch, list_sort(list(line)) AS content FROM landed_lines GROUP BY batch), "
    "f AS (SELECT min(batch) AS batch FROM b GROUP BY content) "
    f"SELECT {host_sql('refererUrl')} AS referrer_host, {day_sql('timestamp')} AS dtime, count(*) AS count, max(batch) AS last_batch FROM ("
    + decoded_clicks_sql("SELECT batch, line FROM landed_lines JOIN f USING (batch)", skip_blank=True, keep="batch")
    + ") GROUP BY ALL"
)


def geography_backfill(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the continent, country and city histories as if the reports had run every month.

    Each history is written to its own table in a new store, with ids like any other run.
    """
    store = ReportStore(spark, store_root or work_dir(spark, "backfill"))
    history = monthly_history(click_geonames_of(spark, root), tables.read_locations(spark, root)).checkpoint(eager=True)
    parts = []
    for report, name in GEOGRAPHY_REPORTS.items():
        schema = geography_report_schema(name)
        rows = history.where(F.col("report") == report).select(F.col("name").alias(name), "count", "last_modified_time")
        first = store.append(report, rows, schema, deterministic=True)
        parts.append(store.appended(report, schema, first).select(
            F.lit(report).alias("report"), F.col(name).alias("name"), "count", "last_modified_time"))
    return reduce(DataFrame.union, parts)


GEOGRAPHY_BACKFILL_SQL = (
    f"WITH l AS ({LOCATED_CLICKS}), r AS (SELECT unnest(generate_series("
    "(SELECT date_trunc('month', min(landed_at)) + INTERVAL 1 MONTH FROM page_clicks), "
    "(SELECT date_trunc('month', max(landed_at)) + INTERVAL 1 MONTH FROM page_clicks), INTERVAL 1 MONTH)) AS run) "
    + " UNION ALL ".join(
        f"SELECT '{report}' AS report, {name} AS name, count(*) AS count, run AS last_modified_time "
        f"FROM l JOIN r ON l.landed_at < r.run GROUP BY {name}, run" for report, name in GEOGRAPHY_REPORTS.items())
)


def repair_histories(histories: dict[str, DataFrame], cleaned: ReportStore) -> DataFrame:
    """Write each history without repeated rows to ``cleaned``, and the surplus rows to ``<table>_surplus`` beside it.

    Of rows with the same name and run time, the one with the smallest id stays. The
    histories themselves are only read; use the cleaned store once this returns. Returns
    the rows that stay, as report, id, name, count and run_time.
    """
    parts = []
    for report, history in histories.items():
        name, stamp = HISTORIES[report]
        schema = geography_report_schema(name) if report in GEOGRAPHY_REPORTS else audience_report_schema(name)
        marked = mark_copies(history, name, stamp)
        cleaned.append(report, marked.where("not surplus"), schema)
        cleaned.append(f"{report}_surplus", marked.where("surplus"), schema)
        parts.append(cleaned.read(report, schema).select(
            F.lit(report).alias("report"), "id", F.col(name).alias("name"), "count", F.col(stamp).alias("run_time")))
    return reduce(DataFrame.union, parts)


def report_history_repair(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Clean the stored geography and audience histories of runs that were appended more than once."""
    histories = {report: tables.read_geography_history(spark, root, report) if report in GEOGRAPHY_REPORTS
                 else tables.read_audience_history(spark, root, report, name) for report, (name, _) in HISTORIES.items()}
    return repair_histories(histories, ReportStore(spark, store_root or work_dir(spark, "repaired")))


REPORT_HISTORY_REPAIR_SQL = " UNION ALL ".join(
    f"SELECT '{report}' AS report, id, {name} AS name, count, {stamp} AS run_time FROM {report} "
    f"QUALIFY row_number() OVER (PARTITION BY {name}, {stamp} ORDER BY id) = 1" for report, (name, stamp) in HISTORIES.items()
)
