"""Landing the click topic as JSON-lines text.

Each micro-batch's record values are written unchanged, one line per record,
by the file sink. The sink's commit log and the checkpoint's offset log make
a restart resume after the last completed batch, so every record lands once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickatlas.functions.records import key_long

LANDING_INTERVAL = "10 seconds"


def decode_stream(records: DataFrame) -> DataFrame:
    """Record key as a big-endian signed long and value as UTF-8 text."""
    return records.select(key_long("key").alias("key"), F.col("value").cast("string").alias("value"))


def land_raw(records: DataFrame, path: str, checkpoint: str, every: str = LANDING_INTERVAL,
             available_now: bool = False) -> StreamingQuery:
    """Start landing record values as text under ``path``; only the value is landed."""
    lines = decode_stream(records).select("value")
    writer = (lines.writeStream.format("text").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all completed batches under the sink's root (column ``line``)."""
    # Only a line feed ends a line: a value may hold a carriage return.
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")
