"""The IPv4 block list: parsing, validation and the usable block table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickatlas.functions.ipv4 import cidr_address, cidr_length, host_bits_clear
from clickatlas.operators.joins import DEFAULT_BROADCAST_ROWS, join_dimension

BLOCK_STATUSES = ("bad_address", "bad_length", "host_bits", "no_id", "shadowed", "usable")


def parsed_blocks(blocks: DataFrame, network: str = "network", geoname_id: str = "geoname_id") -> DataFrame:
    """Add net and plen parsed from CIDR text; either is NULL when it does not parse."""
    return blocks.select(
        F.col(network).alias("network"),
        F.col(geoname_id).cast("long").alias("geoname_id"),
        cidr_address(F.col(network)).alias("net"),
        cidr_length(F.col(network)).alias("plen"),
    )


def usable_blocks(blocks: DataFrame, network: str = "network", geoname_id: str = "geoname_id") -> DataFrame:
    """One row per usable (net, plen) with the smallest geoname_id listed for it.

    A row is unusable when its network does not parse as ``a.b.c.d/len`` with
    octets 0-255 and len 0-32, when its id is NULL, or when the address has a
    bit set below the prefix, since such a block can never match. Repeated
    networks keep their smallest id, so the choice is stable.
    """
    parsed = parsed_blocks(blocks, network, geoname_id)
    ok = (F.col("net").isNotNull() & F.col("plen").isNotNull() & F.col("geoname_id").isNotNull()
          & host_bits_clear(F.col("net"), F.col("plen")))
    return (parsed.where(ok).groupBy("net", "plen")
            .agg(F.min("geoname_id").alias("geoname_id")))


def block_validation(blocks: DataFrame, network: str = "network", geoname_id: str = "geoname_id",
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every block row with the first reason a lookup cannot use it, or 'usable'.

    Reasons in order: bad_address, bad_length, host_bits, no_id, and shadowed
    when another otherwise usable row lists the same network with a smaller id.
    The smallest id per network is aggregated over the otherwise usable rows
    and joined back, so rows that do not parse, whose network is NULL, are
    spread over tasks instead of meeting in one.
    """
    parsed = parsed_blocks(blocks, network, geoname_id)
    base = (F.when(F.col("net").isNull(), "bad_address")
            .when(F.col("plen").isNull(), "bad_length")
            .when(~host_bits_clear(F.col("net"), F.col("plen")), "host_bits")
            .when(F.col("geoname_id").isNull(), "no_id"))
    checked = parsed.withColumn("_base", base)
    smallest = (checked.where(F.col("_base").isNull()).groupBy("net", "plen")
                .agg(F.min("geoname_id").alias("_smallest")))
    joined = join_dimension(checked, smallest, ["net", "plen"], "left", max_broadcast_rows=max_broadcast_rows)
    status = F.coalesce(F.col("_base"), F.when(F.col("geoname_id") > F.col("_smallest"), "shadowed"),
                        F.lit("usable"))
    return joined.select("network", "geoname_id", status.alias("status"))
