"""Reading the stored tables with declared schemas.

A table lives at ``<root>/<name>.parquet``. Each reader declares the columns
it needs, so the scan reads only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickatlas import schemas
from clickatlas.sources.reports import ReportStore


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def read_clicks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_clicks", schemas.LANDED_CLICK)


def read_blocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ip_blocks", schemas.IP_BLOCK)


def read_locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "geo_locations", schemas.LOCATION)


def read_people(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "people", schemas.PERSON)


def read_cookie_map(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cookie_emails", schemas.COOKIE_MAP)


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_lines", schemas.LANDED_LINE)


def read_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "click_records", schemas.RECORD)


def read_url_pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "url_pairs", schemas.URL_PAIR)


def read_urlcount(spark: SparkSession, root: str | ReportStore) -> DataFrame:
    """The stored referrer report history, from the table folder or the store that the jobs append to."""
    if isinstance(root, ReportStore):
        return root.read("urlcount", schemas.REFERRER_REPORT)
    return read_table(spark, root, "urlcount", schemas.URLCOUNT)


def read_geography_history(spark: SparkSession, root: str | ReportStore, report: str) -> DataFrame:
    """The stored continent, country or city report history, from the table folder or the jobs' store."""
    schema = schemas.geography_report_schema(schemas.GEOGRAPHY_REPORTS[report])
    return root.read(report, schema) if isinstance(root, ReportStore) else read_table(spark, root, report, schema)


def read_audience_history(spark: SparkSession, root: str, report: str, name: str) -> DataFrame:
    """The stored gender or birth_date report history; ``name`` is its name column."""
    return read_table(spark, root, report, schemas.audience_report_schema(name))
