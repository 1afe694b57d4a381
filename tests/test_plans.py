"""Plan shape: native expressions only, no nested-loop or cartesian joins, pushed filters."""

import contextlib
import datetime as dt
import io

from clickatlas.plans import geography_queries, history_queries, audience_queries, referrer_queries

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    """The formatted physical plan, as DataFrame.explain prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_geography_and_audience_plans_stay_in_the_jvm(spark, root):
    for df in (geography_queries.located_clicks(spark, root), geography_queries.country_counts(spark, root),
               geography_queries.join_audit(spark, root), audience_queries.identified_clicks(spark, root),
               audience_queries.gender_counts(spark, root), referrer_queries.referrer_daily_counts(spark, root)):
        plan = _plan(df)
        for word in FORBIDDEN:
            assert word not in plan


def test_prefix_join_reuses_one_broadcast_and_never_shuffles_clicks(spark, root):
    df = geography_queries.click_geonames(spark, root)
    df.collect()
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") >= 8
    assert "SortMergeJoin" not in plan


def test_history_range_reaches_the_scan(spark, root):
    df = history_queries.country_series(spark, root, start=dt.datetime(2015, 1, 1), end=dt.datetime(2016, 1, 1))
    plan = _plan(df)
    assert "PushedFilters" in plan and "last_modified_time" in plan.split("PushedFilters")[1][:400]


def test_click_scans_read_only_needed_columns(spark, root):
    df = referrer_queries.referrer_daily_counts(spark, root)
    plan = _plan(df)
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "refererUrl" in read and "timestamp" in read and "cookie" not in read and "ip" not in read


def test_identified_clicks_broadcast_the_small_identity_table(spark, root):
    df = audience_queries.identified_clicks(spark, root)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_counts_aggregate_partially_before_the_shuffle(spark, root):
    plan = _plan(audience_queries.gender_counts(spark, root))
    first_exchange = plan.index("Exchange")
    assert "HashAggregate" in plan[first_exchange:] and plan.count("HashAggregate") >= 4
