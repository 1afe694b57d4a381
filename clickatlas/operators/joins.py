"""Joins of a large fact table with a dimension table.

A dimension is broadcast only after its rows and bytes are checked against
bounds. Beyond the bound the join shuffles, and keys that carry a large share
of the fact rows (a crawler cookie, a hot address, the NULL group) are salted:
their fact rows are spread over several salt values and the matching
dimension rows are copied once per salt, so no single task receives a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is sent whole to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
# The same bound in bytes of its values. The driver holds a broadcast table several times over while it
# builds, packs and sends it, so this has to be a small part of its memory.
DEFAULT_BROADCAST_BYTES = 64 << 20
# A key holding at least this share of the fact rows is treated as hot.
DEFAULT_HOT_SHARE = 0.01
# How many ways a hot key is split.
DEFAULT_SALTS = 64


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def fits_broadcast(df: DataFrame, max_rows: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when the DataFrame has at most max_rows rows and max_bytes bytes; each partition adds up its own share."""
    width = F.lit(0).cast("long")
    for name, kind in df.dtypes:
        size = F.octet_length(F.col(f"`{name}`")) if kind in ("string", "binary") else F.lit(8)
        width = width + F.coalesce(size, F.lit(0))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def hot_keys(facts: DataFrame, on: str | Sequence[str], hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Keys holding at least hot_share of the fact rows, NULL keys excluded.

    The result has at most 1 / hot_share rows, so it is safe to broadcast. The facts are
    read once: the total is the sum of the counts per key.
    """
    keys = _keys(on)
    counts = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total"))
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    hot = F.col("_rows") >= F.floor(F.col("_total") * hot_share)
    return counts.where(not_null).join(F.broadcast(total), hot).select(*keys)


def salted_join(facts: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner",
                hot_share: float = DEFAULT_HOT_SHARE, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Shuffle join that splits hot keys of the fact side across salt values.

    Fact rows of a hot key, and fact rows with a NULL key (which match nothing
    but would all hash to one task), get a salt from a hash of the whole row;
    other rows get salt 0. Dimension rows of hot keys are copied for every
    salt. The result equals ``facts.join(dim, on, how)`` for inner and left
    joins.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    keys = _keys(on)
    hot = F.broadcast(hot_keys(facts, keys, hot_share).withColumn("_hot", F.lit(True)))
    fact_cols = facts.columns
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    tagged = facts.join(hot, keys, "left")
    # Only the row's values decide, so a task that runs again after a lost executor gives each row the same salt.
    row_salt = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in fact_cols)), F.lit(salts))
    salted_facts = tagged.withColumn(
        "_salt", F.when(F.col("_hot") | any_null, row_salt).otherwise(F.lit(0))).drop("_hot")
    copies = (dim.join(hot, keys, "left")
              .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                                              .otherwise(F.array(F.lit(0)))))
              .drop("_hot"))
    return salted_facts.join(copies, keys + ["_salt"], how).drop("_salt")


def join_dimension(facts: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner",
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                   hot_share: float = DEFAULT_HOT_SHARE, salts: int = DEFAULT_SALTS,
                   skew_safe: bool = True) -> DataFrame:
    """Join facts to a dimension: broadcast when its size is proven small, else salted shuffle.

    Streaming facts always take the plain join, which Spark plans as a
    stream-static join. Callers whose keys are uniform by construction (hash
    draws) pass ``skew_safe=False`` to skip the search for hot keys.
    """
    keys = _keys(on)
    if fits_broadcast(dim, max_broadcast_rows):
        return facts.join(F.broadcast(dim), keys, how)
    if facts.isStreaming or not skew_safe:
        return facts.join(dim, keys, how)
    return salted_join(facts, dim, keys, how, hot_share, salts)
