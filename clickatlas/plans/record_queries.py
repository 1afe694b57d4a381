"""Stream record queries: decoding the click topic and encoding clicks as records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickatlas.sources import tables, topics


def decoded_records(spark: SparkSession, root: str) -> DataFrame:
    """Each stored record's partition, offset, send time and JSON text."""
    return topics.decode_records(tables.read_records(spark, root))


DECODED_RECORDS_SQL = (
    "SELECT partition, \"offset\", CASE WHEN octet_length(key) = 8 THEN "
    "CAST(('0x' || hex(key))::UBIGINT AS BIGINT) END AS sent_ms, "
    "CASE WHEN octet_length(key) = 8 THEN make_timestamp_ms(CAST(('0x' || hex(key))::UBIGINT AS BIGINT))::TIMESTAMP END "
    "AS sent_at, decode(value) AS value FROM click_records"
)


def encoded_records(spark: SparkSession, root: str) -> DataFrame:
    """Each stored click as a keyed record: compact JSON value, 8-byte landing-time key."""
    return topics.encode_records(tables.read_clicks(spark, root))


ENCODED_RECORDS_SQL = (
    "SELECT from_hex(lpad(hex(epoch_ms(landed_at)), 16, '0')) AS key, encode(json_object('url', url, "
    "'refererUrl', refererUrl, 'cookie', cookie, 'timestamp', timestamp, 'ip', ip)::VARCHAR) AS value "
    "FROM page_clicks"
)
