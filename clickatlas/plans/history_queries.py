"""Dashboard queries over the stored geography and audience report history.

``root`` is a folder of stored tables. The geography queries also take the
:class:`~clickatlas.sources.reports.ReportStore` that the report jobs append to.
Each takes an optional inclusive, zone-free [start, end]; by default the end
is the latest stamp in the table (standing for the dashboard's now) and the
start six hours earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickatlas.operators import history
from clickatlas.schemas import GEOGRAPHY_REPORTS
from clickatlas.sources import tables


def _history(spark: SparkSession, root: str, report: str, start, end):
    df = tables.read_geography_history(spark, root, report)
    lo, hi = history.default_range(df, end=end, start=start)
    return df, GEOGRAPHY_REPORTS[report], lo, hi


def country_series(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Stored per-country counts of the runs in range, by time then country."""
    df, name, lo, hi = _history(spark, root, "country", start, end)
    return history.report_series(df, name, lo, hi)


def continent_series(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Stored per-continent counts of the runs in range, by time then continent."""
    df, name, lo, hi = _history(spark, root, "continent", start, end)
    return history.report_series(df, name, lo, hi)


def _audience_series(spark: SparkSession, root: str, report: str, name: str, start, end) -> DataFrame:
    df = tables.read_audience_history(spark, root, report, name)
    lo, hi = history.default_range(df, "date_and_time", end=end, start=start)
    return history.report_series(df, name, lo, hi, "date_and_time")


def gender_series(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Stored per-gender counts of the audience runs in range, by time then gender."""
    return _audience_series(spark, root, "gender", "gender", start, end)


def birth_year_series(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Stored per-birth-year counts of the audience runs in range, by time then year."""
    return _audience_series(spark, root, "birth_date", "year", start, end)


def country_peaks(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The largest stored count of each country in range."""
    df, name, lo, hi = _history(spark, root, "country", start, end)
    return history.peaks(df, name, lo, hi)


def country_peak_bands(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Each country's peak in range, banded at 5, 50, 500 and 5,000."""
    df, name, lo, hi = _history(spark, root, "country", start, end)
    return history.peak_bands(df, name, lo, hi)


def continent_shares(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Total stored clicks per continent in range and each one's share."""
    df, name, lo, hi = _history(spark, root, "continent", start, end)
    return history.shares(df, name, lo, hi)


def top_cities(spark: SparkSession, root: str, start=None, end=None, n: int = 10) -> DataFrame:
    """The n largest stored city rows in range; a city may repeat across runs."""
    df, name, lo, hi = _history(spark, root, "city", start, end)
    return history.top_rows(df, name, lo, hi, n)


def city_current(spark: SparkSession, root: str, start=None, end=None, n: int = 10) -> DataFrame:
    """The top city rows reduced to each city's count in its latest run."""
    return history.current_values(top_cities(spark, root, start, end, n)).select("metric", "time", "count")


def duplicate_report_runs(spark: SparkSession, root: str) -> DataFrame:
    """Geography runs appended more than once, in any of the three tables."""
    parts = [history.duplicate_runs(tables.read_geography_history(spark, root, report), report, name)
             for report, name in GEOGRAPHY_REPORTS.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _window(table: str) -> str:
    return (f"(SELECT max(last_modified_time) - INTERVAL 6 HOUR FROM {table}) AND "
            f"(SELECT max(last_modified_time) FROM {table})")


def _known(table: str, name: str) -> str:
    return f"SELECT * FROM {table} WHERE {name} IS NOT NULL AND last_modified_time BETWEEN {_window(table)}"


COUNTRY_SERIES_SQL = (
    f"SELECT last_modified_time AS time, country_iso_code AS metric, count FROM ({_known('country', 'country_iso_code')}) "
    "ORDER BY time, metric"
)
CONTINENT_SERIES_SQL = (
    f"SELECT last_modified_time AS time, continent_name AS metric, count FROM ({_known('continent', 'continent_name')}) "
    "ORDER BY time, metric"
)
GENDER_SERIES_SQL = (
    "SELECT date_and_time AS time, gender AS metric, count FROM gender WHERE gender IS NOT NULL AND date_and_time >= "
    "(SELECT max(date_and_time) - INTERVAL 6 HOUR FROM gender) ORDER BY time, metric"
)
BIRTH_YEAR_SERIES_SQL = (
    "SELECT date_and_time AS time, year AS metric, count FROM birth_date WHERE year IS NOT NULL AND date_and_time >= "
    "(SELECT max(date_and_time) - INTERVAL 6 HOUR FROM birth_date) ORDER BY time, metric"
)
COUNTRY_PEAKS_SQL = (
    f"SELECT country_iso_code AS metric, max(count) AS count FROM ({_known('country', 'country_iso_code')}) "
    "GROUP BY country_iso_code"
)
COUNTRY_PEAK_BANDS_SQL = (
    "SELECT metric, count, CAST((count >= 5)::INT + (count >= 50)::INT + (count >= 500)::INT + "
    f"(count >= 5000)::INT AS INTEGER) AS band FROM ({COUNTRY_PEAKS_SQL})"
)
CONTINENT_SHARES_SQL = (
    "SELECT metric, count, count / sum(count) OVER () AS share FROM (SELECT continent_name AS metric, "
    f"CAST(sum(count) AS BIGINT) AS count FROM ({_known('continent', 'continent_name')}) GROUP BY continent_name)"
)
TOP_CITIES_SQL = (
    f"SELECT last_modified_time AS time, city_name AS metric, count FROM ({_known('city', 'city_name')}) "
    "ORDER BY count DESC, metric ASC, time ASC LIMIT 10"
)
CITY_CURRENT_SQL = (
    f"SELECT metric, max(time) AS time, arg_max(count, (time, count)) AS count FROM ({TOP_CITIES_SQL}) GROUP BY metric"
)
DUPLICATE_REPORT_RUNS_SQL = " UNION ALL ".join(
    f"SELECT '{report}' AS report, last_modified_time, count(*) AS rows, "
    f"count(DISTINCT {name}) + max(CASE WHEN {name} IS NULL THEN 1 ELSE 0 END) AS groups FROM {report} "
    f"GROUP BY last_modified_time HAVING count(*) > count(DISTINCT {name}) + "
    f"max(CASE WHEN {name} IS NULL THEN 1 ELSE 0 END)"
    for report, name in GEOGRAPHY_REPORTS.items()
)
