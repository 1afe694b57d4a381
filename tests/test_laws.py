"""Laws the reports must keep on the stored tables: totals add up across related queries."""

import os

import pytest
from pyspark.sql import functions as F

from clickatlas.plans import audience_queries, geography_queries, history_queries, referrer_queries
from clickatlas.sources import tables

from tests.conftest import data_dir


def _sum(df, column="count"):
    return df.agg(F.sum(column)).first()[0] or 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_totals(spark, folder):
    root = os.path.join(data_dir(), folder)
    if not os.path.exists(root):
        pytest.skip("no such table folder")
    clicks = tables.read_clicks(spark, root).count()
    located = geography_queries.located_clicks(spark, root).count()
    for query in (geography_queries.continent_counts, geography_queries.country_counts,
                  geography_queries.city_counts):
        assert _sum(query(spark, root)) == located
    audit = geography_queries.join_audit(spark, root).first()
    assert audit["rows_before"] == clicks and audit["rows_after"] == located
    assert _sum(geography_queries.location_fanout(spark, root), "extra_rows") == located - clicks
    assert _sum(geography_queries.ip_lookup_misses(spark, root), "clicks") == clicks
    assert geography_queries.click_geonames(spark, root).count() == clicks
    assert _sum(referrer_queries.referrer_daily_counts(spark, root)) == clicks
    identified = audience_queries.identified_clicks(spark, root).count()
    assert _sum(audience_queries.gender_counts(spark, root)) == identified
    assert _sum(audience_queries.birth_year_counts(spark, root)) == identified
    assert audience_queries.audience_reconcile(spark, root).first()["ok"] is True
    shares = history_queries.continent_shares(spark, root)
    if shares.count():
        assert abs(_sum(shares, "share") - 1.0) < 1e-9
    labels = geography_queries.labelled_locations(spark, root)
    for column in ("continent_name", "country_iso_code", "city_name"):
        assert labels.where(F.col(column).isNull() | (F.col(column) == "")).count() == 0
    usable = geography_queries.usable_blocks(spark, root).count()
    statuses = geography_queries.block_validation(spark, root)
    # A network listed twice with the same id has no smaller id to shadow it, so both copies
    # stay usable; they are one usable block.
    usable_rows = statuses.where(F.col("status") == "usable").select("network", "geoname_id").distinct()
    assert usable_rows.count() == usable
