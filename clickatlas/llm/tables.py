"""Intermediate tables, and input columns of any name.

Intermediate tables lie in the cluster's shared folder. They cut long plans and survive
lost executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickatlas.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it back."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """The table with its columns named ``_0``, ``_1`` and so on, so that no name clashes with an operator's own."""
    return df.toDF(*(f"_{i}" for i in range(len(df.columns))))


def named(df: DataFrame, names: Sequence[str], added: Sequence[str] = ()) -> DataFrame:
    """Undo :func:`numbered` and put the ``added`` columns last; they replace input columns of the same name."""
    replaced = {name.lower() for name in added}
    return df.select(*(F.col(f"_{i}").alias(name) for i, name in enumerate(names) if name.lower() not in replaced), *added)
