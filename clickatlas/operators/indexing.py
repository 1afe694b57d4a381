"""Dense row numbers without a single-partition window.

Rows are numbered inside bounded chunks, and each chunk's offset is the
running total of the chunk sizes before it. Only the chunk table, one row per
chunk, is ever ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per numbering chunk: the most rows one task ever sorts.
CHUNK_ROWS = 1 << 20


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add _file and _row: the source file and the row's position in it.

    Must be applied directly to a file scan; (_file, _row) is the stored order.
    Parquet gives the row index itself. Text formats have none, so their rows
    are numbered in scan order, which follows the file.
    """
    fields = df.select("_metadata.*").columns
    row = F.col("_metadata.row_index") if "row_index" in fields else F.monotonically_increasing_id()
    return df.select("*", F.col("_metadata.file_path").alias("_file"), row.alias("_row"))


def dense_index(df: DataFrame, name: str, order: tuple[str, str] = ("_file", "_row"),
                start: int = 0) -> DataFrame:
    """Number rows start, start + 1, ... in the order of (group, position).

    ``order`` names a group column and a position column whose pair is unique,
    such as the stored order from :func:`with_stored_order`. Numbers do not
    depend on how the rows are partitioned.
    """
    group, position = order
    chunked = df.withColumn("_chunk", F.floor(F.col(position) / CHUNK_ROWS))
    ranked = chunked.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(group, "_chunk").orderBy(position)) - 1)
    sizes = chunked.groupBy(group, "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(group, "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    # One offset row per chunk: Spark broadcasts it when its statistics show it is small.
    numbered = ranked.join(offsets.select(group, "_chunk", "_offset"), [group, "_chunk"])
    return (numbered.withColumn(name, F.lit(start) + F.col("_offset") + F.col("_rank"))
            .drop("_chunk", "_rank", "_offset"))


def with_new_ids(df: DataFrame, name: str, start: int) -> DataFrame:
    """Give every row a distinct id from start upwards, following partition order.

    Ids are dense within the run; they come from the partition index and the
    row's place in it, so no data is moved to one task.
    """
    tagged = (df.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(offsets.select("_pid", "_offset"), "_pid")
            .withColumn(name, F.lit(start) + F.col("_offset") + local)
            .drop("_pid", "_mid", "_offset"))
