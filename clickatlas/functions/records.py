"""Stream record encoding: 8-byte big-endian time keys and JSON click values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickatlas.schemas import CLICK_FIELDS

_DAY_MS = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts: str | Column) -> Column:
    """Milliseconds since the epoch of a zone-free timestamp, whatever the session zone.

    Built from the calendar day and the time of day, so a wall-clock time
    that a session zone skips (a daylight-saving gap) is not shifted.
    """
    t = _col(ts).cast("timestamp_ntz")
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), t)
    return (days * _DAY_MS + F.hour(t).cast("long") * 3_600_000 + F.minute(t).cast("long") * 60_000
            + F.floor(seconds * 1000).cast("long"))


def from_epoch_millis(ms: str | Column) -> Column:
    """The zone-free timestamp of a count of epoch milliseconds; NULL outside the years 1 to 9999."""
    m = _col(ms).cast("long")
    m = F.when(m.between(-62_135_596_800_000, 253_402_300_799_999), m)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(m / _DAY_MS).cast("int"))
    rest = F.pmod(m, F.lit(_DAY_MS))
    seconds = (F.pmod(rest, F.lit(60_000)) / 1000).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                F.floor(rest / 3_600_000).cast("int"),
                                F.floor(F.pmod(rest, F.lit(3_600_000)) / 60_000).cast("int"), seconds)


def long_key(value: str | Column) -> Column:
    """A long as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(_col(value).cast("long")), 16, "0"))


def key_long(key: str | Column) -> Column:
    """An 8-byte big-endian key read back as a signed long; NULL unless 8 bytes."""
    k = _col(key)
    return F.when(F.octet_length(k) == 8, F.conv(F.hex(k), 16, -10).cast("long"))


def click_json(fields: Sequence[str] = CLICK_FIELDS) -> Column:
    """A click as compact JSON text with every field present, NULL as null.

    Fields keep their order; quotes, backslashes and control characters are
    escaped, while '/' and non-ASCII text are written as they are.
    """
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def utf8(text: str | Column) -> Column:
    """The UTF-8 bytes of a text column."""
    return F.encode(_col(text), "UTF-8")


def ntz_literal(value) -> Column:
    """A zone-free timestamp literal for a naive datetime, whatever the session or process zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
