"""Longest-prefix IPv4 match of clicks against a block list.

An address lies in a block exactly when the address, masked to the block's
prefix length, equals the block's network number. So the containment join
becomes one equi-join per prefix length in use, longest first, and the first
match wins. All lengths probe the same keyed table ``net * 64 + plen``.

Two plans:

* The block table is broadcast after its row count is checked. Every probe
  reuses that one broadcast, clicks are never shuffled, and the plan also
  runs on a stream.
* Beyond the bound, blocks of length 16 or less, of which there can be at
  most 2^17, are still probed by broadcast. For the longer lengths the
  distinct addresses are exploded over the lengths in use near them,
  shuffle-joined with the blocks (a key of length 17 or more covers at most
  2^15 addresses, so no key is hot), reduced to the longest match per
  address, and joined back to the clicks with hot addresses salted.

Clicks have no id, so the winner is never chosen by grouping click rows;
each click keeps exactly one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickatlas.functions.ipv4 import ip_number, masked
from clickatlas.operators.joins import join_dimension
from clickatlas.session import ensure_checkpoint_dir

_IP = "_ip_number"
# Largest keyed block table broadcast whole. A hashed row takes about 120 bytes,
# and the driver holds the table more than once while it sends it.
BLOCK_BROADCAST_ROWS = 1_000_000
# Blocks this short number at most 2^(SHORT_PREFIX + 1) - 1, so they always fit a broadcast.
SHORT_PREFIX = 16


class KeyedBlocks:
    """A usable block table keyed for probing, with its size and prefix lengths.

    The keyed table is checkpointed once, so its row count, its lengths and
    every probe read the same materialized rows instead of parsing the block
    list again.
    """

    def __init__(self, blocks: DataFrame, materialize: bool = True):
        keyed = blocks.select((F.col("net") * 64 + F.col("plen")).alias("_bkey"),
                              F.col("geoname_id").alias("_bgeo"), F.col("plen").alias("_bplen"))
        if materialize and not keyed.isStreaming:
            ensure_checkpoint_dir(keyed.sparkSession)
            keyed = keyed.checkpoint(eager=True)
        stats = keyed.agg(F.count(F.lit(1)).alias("rows"),
                          F.array_sort(F.collect_set("_bplen")).alias("lengths")).first()
        self.table = keyed.select("_bkey", "_bgeo")
        self.rows = stats["rows"]
        self.lengths = sorted(stats["lengths"] or [], reverse=True)


def _chained(df: DataFrame, keyed: DataFrame, lengths: Sequence[int], out: str, broadcast: bool) -> DataFrame:
    side = F.broadcast(keyed) if broadcast else keyed
    cur = df
    found = []
    for plen in lengths:
        probe = side.alias(f"_b{plen}")
        cur = cur.join(probe, (masked(F.col(_IP), plen) * 64 + plen) == F.col(f"_b{plen}._bkey"), "left")
        found.append(F.col(f"_b{plen}._bgeo"))
    geo = F.coalesce(*found) if found else F.lit(None).cast("long")
    return cur.select(*[F.col(c) for c in df.columns if c != _IP], geo.alias(out))


def _exploded(df: DataFrame, keyed: DataFrame, out: str) -> DataFrame:
    """Longest match per distinct address by a shuffle join; all blocks must be longer than SHORT_PREFIX."""
    addresses = df.select(_IP).where(F.col(_IP).isNotNull()).distinct()
    # Such a block lies within one network of SHORT_PREFIX bits, so an address needs only the lengths used in its own.
    nearby = (keyed.select(F.shiftright("_bkey", 6 + 32 - SHORT_PREFIX).alias("_near"),
                           F.pmod("_bkey", F.lit(64)).cast("int").alias("_plen"))
              .groupBy("_near").agg(F.collect_set("_plen").alias("_plens")))
    probes = (addresses.withColumn("_near", F.shiftright(_IP, 32 - SHORT_PREFIX)).join(F.broadcast(nearby), "_near")
              .select(_IP, F.explode("_plens").alias("_plen")))
    mask = F.expr(f"shiftleft(shiftright({_IP}, 32 - _plen), 32 - _plen)")
    probes = probes.withColumn("_bkey", mask * 64 + F.col("_plen"))
    best = (probes.join(keyed, "_bkey")
            .groupBy(_IP).agg(F.max_by("_bgeo", "_plen").alias(out)))
    return join_dimension(df, best, _IP, "left").drop(_IP)


def longest_prefix_join(df: DataFrame, blocks: DataFrame | KeyedBlocks, ip: str = "ip",
                        out: str = "geoname_id",
                        max_broadcast_rows: int = BLOCK_BROADCAST_ROWS) -> DataFrame:
    """Add ``out``: the geoname_id of the most specific usable block holding ``ip``.

    ``blocks`` is a usable block table (net, plen, geoname_id), one row per
    network, as made by ``usable_blocks``, or the same already keyed. NULL
    when the address is not valid dotted IPv4 or no block holds it. Both edge
    addresses of a block belong to it. One output row per input row,
    repeats included.
    """
    keyed = blocks if isinstance(blocks, KeyedBlocks) else KeyedBlocks(blocks)
    with_number = df.withColumn(_IP, ip_number(F.col(ip)))
    small = keyed.rows <= max_broadcast_rows
    if small or df.isStreaming:
        return _chained(with_number, keyed.table, keyed.lengths, out, broadcast=small)
    long_lengths = [p for p in keyed.lengths if p > SHORT_PREFIX]
    short_lengths = [p for p in keyed.lengths if p <= SHORT_PREFIX]
    short_table = keyed.table.where(F.pmod(F.col("_bkey"), F.lit(64)) <= SHORT_PREFIX)
    long_table = keyed.table.where(F.pmod(F.col("_bkey"), F.lit(64)) > SHORT_PREFIX)
    matched = with_number
    if long_lengths:
        matched = _exploded(matched.withColumn("_keep", F.col(_IP)), long_table, "_long") \
            .withColumnRenamed("_keep", _IP)
    else:
        matched = matched.withColumn("_long", F.lit(None).cast("long"))
    matched = _chained(matched, short_table, short_lengths, "_short", broadcast=True)
    return matched.select(*df.columns, F.coalesce(F.col("_long"), F.col("_short")).alias(out))
