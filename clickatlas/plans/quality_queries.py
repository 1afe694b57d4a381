"""Data-quality queries over the stored clicks and topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickatlas.operators import quality
from clickatlas.sources import tables


def landing_lag(spark: SparkSession, root: str) -> DataFrame:
    """How late clicks land, per landing day; explains why streams use no watermark."""
    return quality.landing_lag(tables.read_clicks(spark, root))


LANDING_LAG_SQL = (
    "WITH c AS (SELECT CAST(landed_at AS DATE) AS landed_day, "
    "floor(epoch_ms(landed_at) / 1000.0 - epoch_ms(TRY_CAST(timestamp AS TIMESTAMP)) / 1000.0) AS lag "
    "FROM page_clicks) "
    "SELECT landed_day, count(*) AS clicks, count(lag) AS timed, count(*) FILTER (WHERE lag < 0) AS early, "
    "count(*) FILTER (WHERE lag > 3600) AS late_hour, count(*) FILTER (WHERE lag > 86400) AS late_day, "
    "CAST(max(lag) AS BIGINT) AS max_lag_seconds FROM c GROUP BY landed_day"
)


def resent_records(spark: SparkSession, root: str) -> DataFrame:
    """Topic records sent more than once (same key and value)."""
    return quality.resent_records(tables.read_records(spark, root))


RESENT_RECORDS_SQL = (
    "SELECT CASE WHEN octet_length(key) = 8 THEN CAST(('0x' || hex(key))::UBIGINT AS BIGINT) END AS sent_ms, "
    "decode(value) AS value, count(*) AS sends, count(DISTINCT partition) AS partitions, "
    "first(\"offset\" ORDER BY timestamp NULLS FIRST, \"offset\") AS first_offset FROM click_records GROUP BY key, value HAVING count(*) >= 2"
)


def crawler_cookies(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Cookies with at least 1% of all clicks: their share, addresses and share of direct clicks."""
    clicks = tables.read_clicks(spark, root)
    return quality.heavy_cookies(clicks, clicks.count(), min_share)


CRAWLER_COOKIES_SQL = (
    "WITH t AS (SELECT count(*) AS total FROM page_clicks), c AS (SELECT cookie, count(*) AS clicks, "
    "count(DISTINCT ip) AS addresses, count(*) FILTER (WHERE refererUrl IS NULL OR refererUrl = '') AS direct "
    "FROM page_clicks WHERE cookie IS NOT NULL GROUP BY cookie) "
    "SELECT cookie, clicks, clicks / total AS share, addresses, direct / clicks AS direct_share FROM c, t "
    "WHERE clicks / total >= 0.01"
)


def landed_batch_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Landing directories whose lines repeat an earlier batch, which double every count."""
    return quality.batch_repeats(tables.read_landed_lines(spark, root))


# Compares each batch's sorted lines exactly, so it also checks the hash fingerprint.
LANDED_BATCH_REPEATS_SQL = (
    "WITH b AS (SELECT batch, count(*) AS lines, list_sort(list(line)) AS content, "
    "TRY_CAST(split_part(batch, '-', -1) AS BIGINT) AS ms FROM landed_lines GROUP BY batch), "
    "f AS (SELECT content, arg_min(batch, (ms, batch)) AS original FROM b GROUP BY content) "
    "SELECT b.batch, f.original AS original_batch, b.lines FROM b JOIN f USING (content) WHERE b.batch <> f.original"
)
