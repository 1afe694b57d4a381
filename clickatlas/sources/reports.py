"""Report tables: append-only stores of counts, in Parquet or over JDBC.

Each run appends its rows and never touches earlier ones. Geography and
audience rows carry a run stamp; ids continue after the largest stored id.
"""

from __future__ import annotations

import datetime as dt
import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickatlas.functions.records import ntz_literal
from clickatlas.operators.indexing import with_new_ids
from clickatlas.session import ensure_checkpoint_dir, path_exists


def stamp(df: DataFrame, name: str, at: dt.datetime) -> DataFrame:
    """Add the run time to every row; one stamp per run, shared by its reports."""
    return df.withColumn(name, ntz_literal(at))


class ReportStore:
    """Report tables as Parquet folders under one root: ``<root>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        """Whether the table has been written."""
        return path_exists(self.spark, self.path(table))

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def next_id(self, table: str, schema: T.StructType) -> int:
        if "id" not in schema.fieldNames():
            return 0
        top = self.read(table, schema).agg(F.max("id")).first()[0]
        return 1 if top is None else top + 1

    def append(self, table: str, rows: DataFrame, schema: T.StructType, deterministic: bool = False) -> int | None:
        """Append rows, giving them new ids when the table has an id column; returns the first new id.

        Ids are assigned to a fixed set of rows: unless the caller says the
        rows are computed deterministically (for instance from a checkpoint),
        they are checkpointed first, so a retried task cannot change them.
        """
        first = None
        if "id" in schema.fieldNames() and "id" not in rows.columns:
            if not deterministic:
                ensure_checkpoint_dir(self.spark)
                rows = rows.checkpoint(eager=True)
            first = self.next_id(table, schema)
            rows = with_new_ids(rows, "id", first)
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) \
            .write.mode("append").parquet(self.path(table))
        return first

    def appended(self, table: str, schema: T.StructType, first: int | None) -> DataFrame:
        """The rows one append added: ids from its first new id on (all rows when unknown)."""
        rows = self.read(table, schema)
        return rows if first is None else rows.where(F.col("id") >= first)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                writers: int | None = None) -> None:
    """Append a report to a database table; ``writers`` caps concurrent connections."""
    out = df.coalesce(writers) if writers else df
    out.write.jdbc(url, table, mode="append", properties=properties)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Scan stored report history from a database table."""
    return spark.read.jdbc(url, table, properties=properties)


# How databases report a table that is not there, by message or by SQL state.
_MISSING_TABLE = re.compile(r"(table|relation|view)\b.{0,200}(does not exist|doesn't exist|not found)|no such table"
                            r"|42S02|42P01", re.IGNORECASE | re.DOTALL)


class JdbcReportStore(ReportStore):
    """Report tables in a database, appended and read over JDBC.

    Same interface as :class:`ReportStore`; ``writers`` caps the number of
    concurrent connections an append opens.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str], writers: int | None = 8):
        super().__init__(spark, url)
        self.url = url
        self.properties = properties
        self.writers = writers

    def exists(self, table: str) -> bool:
        try:
            read_jdbc(self.spark, self.url, f"(SELECT 1 AS one FROM {table} WHERE 1 = 0) probe",
                      self.properties).schema
            return True
        except (AnalysisException, Py4JJavaError) as error:
            # Any other failure, such as a lost connection, must not read as an empty history.
            if _MISSING_TABLE.search(str(error)):
                return False
            raise

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        return conform_columns(read_jdbc(self.spark, self.url, table, self.properties), schema)

    def append(self, table: str, rows: DataFrame, schema: T.StructType, deterministic: bool = False) -> int | None:
        """Append rows; the database assigns ids, as auto-increment report tables do."""
        first = self.next_id(table, schema)
        columns = [f for f in schema.fields if f.name != "id"]
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in columns])
        append_jdbc(out, self.url, table, self.properties, self.writers)
        return first


def conform_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, case-insensitively, as databases may fold names."""
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(f"`{by_lower.get(f.name.lower(), f.name)}`").cast(f.dataType).alias(f.name)
                       for f in schema.fields])
