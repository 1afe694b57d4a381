"""The click topic: records in, records out.

On a cluster the topic is Kafka. The same record layout (key, value, topic,
partition, offset, timestamp, timestampType) can also sit in a folder of
Parquet files, which a file stream reads exactly like the broker source;
the streaming jobs accept either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickatlas.functions.records import click_json, epoch_millis, from_epoch_millis, key_long, long_key, utf8
from clickatlas.schemas import CLICK_FIELDS, RECORD
from clickatlas.session import path_exists


def click_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to one Kafka topic; servers and topic are required."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .load())


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream reads folders; a single file is named by a glob matching only itself."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and not fs.getFileStatus(hadoop_path).isDirectory():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                  topic: str | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A stream of records stored as Parquet at ``path`` (a folder or one file), with the declared schema.

    With ``topic``, only that topic's records are read, as a subscription would. A
    micro-batch takes all new files unless one of the two bounds is given.
    """
    reader = spark.readStream.schema(RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    records = reader.parquet(_stream_path(spark, path))
    return records.where(F.col("topic") == topic) if topic else records


def decode_records(records: DataFrame) -> DataFrame:
    """Send time and JSON text of each record; the key is a big-endian signed long."""
    sent_ms = key_long("key")
    return records.select("partition", "offset", sent_ms.alias("sent_ms"),
                          from_epoch_millis(sent_ms).alias("sent_at"),
                          F.col("value").cast("string").alias("value"))


def encode_records(clicks: DataFrame, key_time: str = "landed_at", key_ms: Column | None = None) -> DataFrame:
    """Clicks as keyed records: JSON value of the five fields, 8-byte time key.

    The key is ``key_ms`` when given (epoch milliseconds), else the zone-free
    time column ``key_time`` in epoch milliseconds.
    """
    millis = key_ms if key_ms is not None else epoch_millis(key_time)
    return clicks.select(long_key(millis).alias("key"), utf8(click_json(CLICK_FIELDS)).alias("value"))


def publish_millis() -> Column:
    """The current time in epoch milliseconds, independent of the session zone."""
    return F.unix_millis(F.current_timestamp())


def publish(records: DataFrame, topic: str, servers: str | None = None, path: str | None = None) -> None:
    """Publish keyed records to the topic: Kafka when servers are given, else a record folder.

    In a record folder, each record gets the topic name, the partition of the
    task that wrote it and an offset that increases within that partition. A later
    call goes on after the largest stored offset.
    """
    if servers:
        (records.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
        return
    if path is None:
        raise ValueError("publish needs Kafka servers or a record folder path")
    now = from_epoch_millis(publish_millis())
    pid = F.spark_partition_id()
    spark = records.sparkSession
    last = spark.read.parquet(path).agg(F.max("offset")).first()[0] if path_exists(spark, path) else None
    start = 0 if last is None else last + 1
    offset = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33) + start
    out = records.select("key", "value", F.lit(topic).alias("topic"), pid.alias("partition"),
                         offset.alias("offset"), now.alias("timestamp"), F.lit(0).alias("timestampType"))
    out.write.mode("append").parquet(path)
