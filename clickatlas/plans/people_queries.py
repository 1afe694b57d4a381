"""People table jobs: CSV round trip and fresh person ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickatlas.schemas import PERSON, PERSON_FIELDS
from clickatlas.session import work_dir
from clickatlas.sources import tables
from clickatlas.sources.csv_files import read_csv_by_name, write_csv


def write_people_csv(people: DataFrame, path: str) -> None:
    """Write people as CSV with a header, replacing earlier output at the path."""
    write_csv(people.select(*PERSON_FIELDS), path)


def people_csv_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write people as CSV with a header and read them back by column name."""
    out = out or work_dir(spark, "people_csv")
    write_people_csv(tables.read_people(spark, root), out)
    return read_csv_by_name(spark, out, PERSON)


def assign_person_ids(people: DataFrame) -> DataFrame:
    """Replace each person's uuid with a new random version-4 UUID; uuid may be absent."""
    others = [c for c in PERSON_FIELDS if c != "uuid"]
    return people.select(F.expr("uuid()").alias("uuid"), *[F.col(c) for c in others])


def person_ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Give every person a fresh UUID and write the people CSV; returns the rows written.

    The ids are random, so the result is read back from the written folder
    rather than recomputed.
    """
    out = out or work_dir(spark, "person_ids")
    write_people_csv(assign_person_ids(tables.read_people(spark, root)), out)
    return read_csv_by_name(spark, out, PERSON)


# CSV turns an empty string into NULL on the way back, so the check does too.
PEOPLE_CSV_ROUND_TRIP_SQL = (
    "SELECT nullif(uuid, '') AS uuid, nullif(firstName, '') AS firstName, nullif(lastName, '') AS lastName, "
    "nullif(birthDate, '') AS birthDate, nullif(gender, '') AS gender, nullif(email, '') AS email, "
    "nullif(deviceID, '') AS deviceID FROM people"
)
