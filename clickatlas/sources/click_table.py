"""Tables that take in landed batches, each once: typed clicks, and clicks per referrer host and day.

Every load writes its rows to a folder of its own and then its ledger: the batches it
saw, with a fingerprint of their lines. A load counts once its ledger is complete. What an
interrupted load left behind is never read, and the next load takes its batches again. A
batch that the ledger knows, by name or by its lines, adds no clicks.

One load runs at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickatlas.functions.text import click_day, referrer_host
from clickatlas.schemas import LANDED_CLICK
from clickatlas.session import list_subfolders, path_exists
from clickatlas.sources.json_lines import decode_lenient

_LEDGER = "batch string, lines bigint, first_sum decimal(38,0), second_sum decimal(38,0), loaded boolean"
_PRINT = ["lines", "first_sum", "second_sum"]
_COUNTS = "referrer_host string, dtime date, count bigint, last_batch string"
# The last millisecond of the year 9999.
_LAST_MILLIS = 253_402_300_799_999


def landing_time(batch: str) -> Column:
    """The landing time in a batch name ``stream-<epoch milliseconds>``, zone-free; NULL for other names."""
    millis = F.regexp_extract(batch, r"^stream-([0-9]+)\z", 1).try_cast("long")
    return F.when(millis.between(0, _LAST_MILLIS), F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=(millis / 1000).cast("decimal(18,6)")))


def batch_prints(lines: DataFrame) -> DataFrame:
    """Per batch its number of lines and two sums of line hashes, which do not depend on the order of the lines."""
    return lines.groupBy("batch").agg(
        F.count(F.lit(1)).alias("lines"),
        *(F.sum(F.xxhash64(F.lit(seed), "line").cast("decimal(20,0)")).cast("decimal(38,0)").alias(name)
          for seed, name in enumerate(_PRINT[1:])))


class BatchTable:
    """What the tables share: a ledger under ``root`` of the batches that finished loads have seen."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _loads(self) -> list[str]:
        names = list_subfolders(self.spark, f"{self.root}/ledger")
        return [n for n in names if path_exists(self.spark, f"{self.root}/ledger/{n}/_SUCCESS")]

    def ledger(self) -> DataFrame:
        """All batches seen so far, and whether their clicks were loaded or repeat others."""
        paths = [f"{self.root}/ledger/{name}" for name in self._loads()]
        return self.spark.read.schema(_LEDGER).parquet(*paths) if paths else self.spark.createDataFrame([], _LEDGER)

    def _load(self, lines: DataFrame, write: Callable[[DataFrame, str], None]) -> int:
        """Call ``write`` with the lines of batches that are new and a name for the load; returns the number of batches.

        Of new batches with the same lines, the first by name is loaded. A batch whose lines
        were loaded before under any name is left out.
        """
        # Names of later loads come later in order; the random part keeps clear of what an interrupted load left.
        ledger, name = self.ledger(), f"{len(self._loads()):08}-{uuid.uuid4().hex}"
        # The ledger is small next to the lines: one row for each batch.
        new = lines.join(ledger.select("batch"), "batch", "left_anti")
        same = Window.partitionBy(*_PRINT).orderBy("batch")
        seen = ledger.select(*_PRINT).distinct().withColumn("known", F.lit(True))
        judged = (batch_prints(new).withColumn("first", F.row_number().over(same) == 1).join(seen, _PRINT, "left")
                  .select("batch", *_PRINT, (F.col("first") & F.col("known").isNull()).alias("loaded")))
        pending = f"{self.root}/pending/{name}"
        judged.write.parquet(pending)
        judged = self.spark.read.schema(_LEDGER).parquet(pending)
        count = judged.where("loaded").count()
        if judged.isEmpty():
            return 0
        write(new.join(judged.where("loaded").select("batch"), "batch", "left_semi"), name)
        judged.write.parquet(f"{self.root}/ledger/{name}")
        return count


class ClickTable(BatchTable):
    """Typed clicks under ``root``, in one folder for each finished load."""

    def clicks(self) -> DataFrame:
        """The clicks of all finished loads."""
        paths = [f"{self.root}/clicks/{name}" for name in self._loads()]
        return self.spark.read.schema(LANDED_CLICK).parquet(*paths) if paths else self.spark.createDataFrame([], LANDED_CLICK)

    def load(self, lines: DataFrame) -> int:
        """Load the batches that are new; returns how many. ``lines`` has columns batch and line.

        Lines without text are no clicks; lines that are no JSON object become clicks without values.
        """
        def write(wanted: DataFrame, name: str) -> None:
            decode_lenient(wanted, keep=["batch"]).select(
                *(F.col(f.name) for f in LANDED_CLICK.fields if f.name != "landed_at"),
                landing_time("batch").alias("landed_at")).write.parquet(f"{self.root}/clicks/{name}")

        return self._load(lines, write)


class ReferrerCounts(BatchTable):
    """Clicks per referrer host and day under ``root``, one row each, brought up to date from new batches alone.

    Each update writes the table anew, since it is small next to the clicks, and readers
    see the former one until the update is complete.
    """

    def counts(self) -> DataFrame:
        """Columns referrer_host, dtime, count, and last_batch: the last batch by name with such a click."""
        newest = max(self._loads(), default=None)
        if newest is None:
            return self.spark.createDataFrame([], _COUNTS)
        return self.spark.read.schema(_COUNTS).parquet(f"{self.root}/counts/{newest}")

    def update(self, lines: DataFrame) -> int:
        """Add the clicks of new batches; returns the number of batches. ``lines`` is as in :meth:`ClickTable.load`."""
        before = self.counts()

        def write(wanted: DataFrame, name: str) -> None:
            added = (decode_lenient(wanted, keep=["batch"])
                     .groupBy(referrer_host("refererUrl").alias("referrer_host"), click_day("timestamp").alias("dtime"))
                     .agg(F.count(F.lit(1)).alias("count"), F.max("batch").alias("last_batch")))
            (before.unionByName(added).groupBy("referrer_host", "dtime")
             .agg(F.sum("count").alias("count"), F.max("last_batch").alias("last_batch"))
             .write.parquet(f"{self.root}/counts/{name}"))

        return self._load(lines, write)
