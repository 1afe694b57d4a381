"""Referrer host, click day and birth year: slices of stored text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text after one of these exact lower-case schemes is cut at its slashes.
HTTP_SCHEMES = ("http://", "https://")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def referrer_host(referer_url: str | Column) -> Column:
    """The host part of a referrer URL by the fixed slash rule.

    When the value starts with ``http://`` or ``https://`` (lower case exactly)
    and has a further ``/`` after that prefix, the host is the text between the
    second and third ``/``. Otherwise it is the text before the first ``/``, or
    the whole value when it has none. Nothing is trimmed or case-folded, so
    ports, user info and odd schemes stay: ``https://a.example`` gives
    ``https:``, ``ftp://f.example/x`` gives ``ftp:``. NULL stays NULL.
    """
    url = _col(referer_url)
    slash_after_scheme = F.lit(False)
    for scheme in HTTP_SCHEMES:
        rest = F.substring(url, len(scheme) + 1, 1 << 30)
        slash_after_scheme = slash_after_scheme | (url.startswith(scheme) & (F.instr(rest, "/") > 0))
    return (F.when(slash_after_scheme, F.split_part(url, F.lit("/"), F.lit(3)))
            .otherwise(F.split_part(url, F.lit("/"), F.lit(1))))


def click_day(event_time: str | Column) -> Column:
    """The day of a click: its first ten characters read as a yyyy-MM-dd date.

    No time zone is applied. NULL when the text is NULL, shorter than ten
    characters, or the characters are no valid proleptic Gregorian date in
    years 1 to 9999 (``2017-02-30``, ``31/12/2016``, epoch digits).
    """
    head = F.substring(_col(event_time), 1, 10)
    well_formed = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (F.substring(head, 1, 4) != "0000")
    return F.when(well_formed, F.try_to_date(head, "yyyy-MM-dd"))


def birth_year(birth_date: str | Column) -> Column:
    """The first four characters of a birth date, unvalidated and untrimmed."""
    return F.substring(_col(birth_date), 1, 4)


def click_time(event_time: str | Column) -> Column:
    """The time of a click as a zone-free timestamp.

    NULL unless the text is a valid ``yyyy-MM-dd HH:mm:ss.f`` with one to three
    fraction digits, in years 1 to 9999.
    """
    text = _col(event_time)
    well_formed = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}\z")
    return F.when(well_formed & (F.substring(text, 1, 4) != "0000"), text.try_cast("timestamp_ntz"))
