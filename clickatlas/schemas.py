"""Declared schemas of every input and report table.

Nothing is ever inferred: each reader binds data to one of these schemas.
"""

from pyspark.sql import types as T

CLICK_FIELDS = ("url", "refererUrl", "cookie", "timestamp", "ip")

# A click as the producer writes it: five text fields, no click id.
CLICK = T.StructType([T.StructField(name, T.StringType()) for name in CLICK_FIELDS])

# A landed click as stored in the click table: the click plus its micro-batch time.
LANDED_CLICK = T.StructType(CLICK.fields + [T.StructField("landed_at", T.TimestampNTZType())])

# One record of the click topic, as a stream source yields it.
RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One landed JSON line and the landing directory it came from.
LANDED_LINE = T.StructType([
    T.StructField("batch", T.StringType()),
    T.StructField("line", T.StringType()),
])

PERSON_FIELDS = ("uuid", "firstName", "lastName", "birthDate", "gender", "email", "deviceID")
PERSON = T.StructType([T.StructField(name, T.StringType()) for name in PERSON_FIELDS])

COOKIE_MAP = T.StructType([
    T.StructField("cookie", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

# The two columns of the block list that a lookup needs.
IP_BLOCK = T.StructType([
    T.StructField("network", T.StringType()),
    T.StructField("geoname_id", T.LongType()),
])

LOCATION = T.StructType([
    T.StructField("geoname_id", T.LongType()),
    T.StructField("locale_code", T.StringType()),
    T.StructField("continent_name", T.StringType()),
    T.StructField("country_iso_code", T.StringType()),
    T.StructField("city_name", T.StringType()),
])

URL_PAIR = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("refererUrl", T.StringType()),
])

# Stored referrer report rows; there is no run stamp.
URLCOUNT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("referrer_host", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("dtime", T.TimestampNTZType()),
])


# Referrer report rows as this library appends them: counts are 64-bit.
REFERRER_REPORT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("referrer_host", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("dtime", T.TimestampNTZType()),
])


def geography_report_schema(name_column: str) -> T.StructType:
    """Stored continent, country or city report rows."""
    return T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField(name_column, T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("last_modified_time", T.TimestampNTZType()),
    ])


def audience_report_schema(name_column: str) -> T.StructType:
    """Stored gender or birth-year report rows."""
    return T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField(name_column, T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("date_and_time", T.TimestampNTZType()),
    ])


# The name column of each geography report table.
GEOGRAPHY_REPORTS = {
    "continent": "continent_name",
    "country": "country_iso_code",
    "city": "city_name",
}
