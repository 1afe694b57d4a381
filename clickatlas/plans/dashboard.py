"""The whole dashboard in one run: append all traffic reports, then answer its panels from the store."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickatlas.operators import history
from clickatlas.operators.geography import ranked
from clickatlas.plans.history_queries import city_current, continent_shares, country_peaks
from clickatlas.plans.jobs import run_geography, run_referrers
from clickatlas.schemas import GEOGRAPHY_REPORTS
from clickatlas.sources.reports import ReportStore
from clickatlas.sources.tables import read_urlcount


def dashboard_panels(store: ReportStore, run_at: dt.datetime) -> DataFrame:
    """What the dashboard shows at ``run_at``, one row per panel and metric; only continents have a share.

    The geography panels cover the six hours up to ``run_at``, the referrer panel its fixed range.
    """
    span = (run_at - history.LOOKBACK, run_at)
    panels = {"country": country_peaks(store.spark, store, *span), "continent": continent_shares(store.spark, store, *span),
              "city": city_current(store.spark, store, *span), "referrer": history.top_referrers(read_urlcount(store.spark, store))}
    return reduce(DataFrame.union, (rows.select(
        F.lit(panel).alias("panel"), "metric", F.col("count").cast("long").alias("count"),
        (F.col("share") if "share" in rows.columns else F.lit(None)).cast("double").alias("share"))
        for panel, rows in panels.items()))


def refresh_dashboard(clicks: DataFrame, blocks: DataFrame, locations: DataFrame, store: ReportStore,
                      run_at: dt.datetime, show: bool = True) -> DataFrame:
    """Append the referrer report and the three geography reports, all geography rows stamped ``run_at``.

    Shows the ten largest rows of each geography report, then returns the panels. Earlier
    rows of the store stay as they are, so a second run over the same clicks adds its
    referrer counts again.
    """
    run_referrers(clicks, store)
    appended = run_geography(clicks, blocks, locations, store, run_at).rows
    if show:
        for report in GEOGRAPHY_REPORTS:
            ranked(appended.where(F.col("report") == report), "name").show(truncate=False)
    return dashboard_panels(store, run_at)
