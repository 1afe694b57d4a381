"""Forgetting people: which cookies to forget, and tables without them.

Every function takes the keys to forget as a table of one column. Referrers, pages and
times of clicks stay, so no referrer count changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickatlas.operators.joins import join_dimension
from clickatlas.schemas import CLICK_FIELDS
from clickatlas.sources.json_lines import click_fields

# What ties a click to a person.
PERSONAL_FIELDS = ("cookie", "ip")
# A field's name, and its text value up to the closing quote or to the end of a line that was cut off.
_NAMED = r'("(?:%s)"\s*:\s*)'
_TEXT = r'"((?:[^"\\]|\\.)*)\\?(?:"|$)'


def orphaned_emails(cookie_map: DataFrame, people: DataFrame) -> DataFrame:
    """Emails that cookies are mapped to but no person has: those of people already removed."""
    mapped = cookie_map.select("email").where("email is not null").distinct()
    return mapped.join(people.select("email").where("email is not null").distinct(), "email", "left_anti")


def cookies_of(cookie_map: DataFrame, emails: DataFrame) -> DataFrame:
    """Cookies with a mapping to any of the emails, whatever else they are mapped to."""
    mapped = cookie_map.select("cookie", "email").where("cookie is not null and email is not null").distinct()
    return mapped.join(emails.distinct(), "email", "left_semi").select("cookie").distinct()


def _marked(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows with ``_forgotten`` true where the column holds one of the keys, else NULL."""
    listed = keys.toDF(column).distinct().withColumn("_forgotten", F.lit(True))
    return join_dimension(df, listed, column, "left").select(*df.columns, "_forgotten")


def without(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose column holds none of the keys; NULL stays."""
    return _marked(df, keys, column).where("_forgotten is null").drop("_forgotten")


def clear_clicks(clicks: DataFrame, cookies: DataFrame) -> DataFrame:
    """All clicks, those of the cookies without cookie and address."""
    marked = _marked(clicks, cookies, "cookie")
    return marked.select(*(F.when(F.col("_forgotten").isNull(), F.col(c)).alias(c) if c in PERSONAL_FIELDS else F.col(c)
                           for c in clicks.columns))


def clear_lines(lines: DataFrame, cookies: DataFrame) -> DataFrame:
    """All landed JSON lines, those of the cookies with null as cookie and address.

    The rest of a line's text stays as it is, also in broken lines. Objects that spell
    the two names or their values unusually are written anew with their other click fields.
    """
    def fields(line):
        return dict(zip(CLICK_FIELDS, click_fields(line)))

    line = F.col("line")
    in_text = F.nullif(F.regexp_extract(line, _NAMED % "cookie" + _TEXT, 2), F.lit(""))
    marked = _marked(lines.withColumn("_cookie", F.coalesce(fields(line)["cookie"], in_text)), cookies, "_cookie")
    cleared = F.regexp_replace(line, _NAMED % "|".join(PERSONAL_FIELDS) + _TEXT, "$1null")
    left = fields(cleared)
    anew = F.to_json(F.struct(*(c for name, c in left.items() if name not in PERSONAL_FIELDS)))
    unclear = F.coalesce(*(left[name] for name in PERSONAL_FIELDS)).isNotNull()
    return marked.withColumn("line", F.when(F.col("_forgotten").isNull(), line).when(unclear, anew).otherwise(cleared)).select(
        *lines.columns)
