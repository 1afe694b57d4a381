import ipaddress
import random

import pytest

from clickatlas.functions.ipv4 import ip_number
from clickatlas.operators.blocks import block_validation, usable_blocks
from clickatlas.operators.prefix_join import KeyedBlocks, longest_prefix_join

IP_CASES = [
    ("010.1.2.3", 167838211),
    ("255.255.255.255", 4294967295),
    ("0.0.0.0", 0),
    ("1.2.3.256", None),
    ("10.1.2", None),
    ("10.1.2.3.9", None),
    ("::1", None),
    ("", None),
    (None, None),
    (" 10.1.2.3", None),
    ("10.1.2.3 ", None),
    ("10.1.2.3\n", None),
    ("+1.2.3.4", None),
    ("-1.2.3.4", None),
    ("a.b.c.d", None),
    ("0010.0.0.1", 167772161),
    ("1..2.3", None),
]


def test_ip_number_accepts_exactly_four_decimal_octets(spark):
    df = spark.createDataFrame(IP_CASES, "ip string, expected long")
    for row in df.select("ip", "expected", ip_number("ip").alias("n")).collect():
        assert row["n"] == row["expected"], row


# Blocks of the worked example: nested blocks, a blank id, host bits set, and the top /31.
EXAMPLE_BLOCKS = [("10.0.0.0/8", 1), ("10.1.0.0/16", 2), ("10.1.2.0/24", 3), ("10.1.2.3/32", 4),
                  ("10.2.0.0/16", None), ("10.3.0.1/16", 5), ("255.255.255.254/31", 6)]
EXAMPLE_LOOKUPS = [("10.1.2.3", 4), ("10.1.2.0", 3), ("10.1.2.255", 3), ("10.1.3.0", 2), ("10.2.0.1", 1),
                   ("10.3.0.1", 1), ("255.255.255.255", 6), ("010.1.2.3", 4), ("11.0.0.0", None),
                   ("10.1.1.256", None), ("10.1.2.3.9", None), ("10.1.2", None), ("::1", None), ("", None),
                   (None, None)]


@pytest.mark.parametrize("max_broadcast_rows", [2_000_000, 0])
def test_longest_prefix_join_worked_example(spark, max_broadcast_rows):
    blocks = usable_blocks(spark.createDataFrame(EXAMPLE_BLOCKS, "network string, geoname_id long"))
    clicks = spark.createDataFrame(EXAMPLE_LOOKUPS, "ip string, expected long")
    got = longest_prefix_join(clicks, blocks, max_broadcast_rows=max_broadcast_rows).collect()
    assert len(got) == len(EXAMPLE_LOOKUPS)
    for row in got:
        assert row["geoname_id"] == row["expected"], row


def _random_blocks(rng: random.Random):
    blocks = {("0.0.0.0", 0): 1000}
    for i in range(400):
        plen = rng.choice([8, 12, 16, 20, 24, 28, 31, 32])
        net = rng.getrandbits(32) >> (32 - plen) << (32 - plen)
        blocks[(str(ipaddress.IPv4Address(net)), plen)] = 1 + i
        for child in range(2):
            cplen = min(32, plen + rng.randint(1, 8))
            cnet = net | (rng.getrandbits(cplen - plen) << (32 - cplen) if cplen > plen else 0)
            blocks[(str(ipaddress.IPv4Address(cnet)), cplen)] = 5000 + i * 2 + child
    return [(f"{a}/{p}", g) for (a, p), g in blocks.items()]


def _oracle(blocks, ip):
    try:
        address = ipaddress.IPv4Address(ip)
    except (ipaddress.AddressValueError, ValueError):
        return None
    best = None
    for network, gid in blocks:
        net = ipaddress.IPv4Network(network)
        if address in net and (best is None or net.prefixlen > best[0]):
            best = (net.prefixlen, gid)
    return None if best is None else best[1]


@pytest.mark.parametrize("max_broadcast_rows", [2_000_000, 0])
def test_longest_prefix_join_matches_a_linear_scan(spark, max_broadcast_rows):
    rng = random.Random(20240131)
    blocks = _random_blocks(rng)
    probes = []
    for network, _ in blocks[:300]:
        net = ipaddress.IPv4Network(network)
        first, last = int(net.network_address), int(net.broadcast_address)
        for value in (first - 1, first, last, last + 1, rng.randint(first, last)):
            if 0 <= value < 2 ** 32:
                probes.append(str(ipaddress.IPv4Address(value)))
    probes += [str(ipaddress.IPv4Address(rng.getrandbits(32))) for _ in range(300)]
    probes += probes[:20]
    df_blocks = usable_blocks(spark.createDataFrame(blocks, "network string, geoname_id long"))
    clicks = spark.createDataFrame([(p,) for p in probes], "ip string")
    got = longest_prefix_join(clicks, KeyedBlocks(df_blocks), max_broadcast_rows=max_broadcast_rows).collect()
    assert len(got) == len(probes)
    expected = sorted((p, _oracle(blocks, p)) for p in probes)
    assert sorted((r["ip"], r["geoname_id"]) for r in got) == expected


def test_shorter_block_never_changes_a_match(spark):
    base = usable_blocks(spark.createDataFrame(EXAMPLE_BLOCKS, "network string, geoname_id long"))
    wider = usable_blocks(spark.createDataFrame(EXAMPLE_BLOCKS + [("0.0.0.0/0", 99)],
                                                "network string, geoname_id long"))
    clicks = spark.createDataFrame(EXAMPLE_LOOKUPS, "ip string, expected long")
    before = {r["ip"]: r["geoname_id"] for r in longest_prefix_join(clicks, base).collect()}
    after = {r["ip"]: r["geoname_id"] for r in longest_prefix_join(clicks, wider).collect()}
    for ip, gid in before.items():
        if gid is not None:
            assert after[ip] == gid
        elif ip is not None and "." in ip and ip.count(".") == 3 and "256" not in ip:
            assert after[ip] == 99


@pytest.mark.parametrize("max_broadcast_rows", [2_000_000, 0])
def test_block_validation_reasons(spark, max_broadcast_rows):
    rows = [("10.0.0.0/8", 1), ("10.0.0.0/8", 7), ("10.0.0.1/8", 2), ("10.0.0.0/33", 3), ("10.0.0.0", 3),
            ("10.0.0.0/", 3), ("10.0.0.0/-1", 3), ("10.0.0.256/8", 3), ("x.0.0.0/8", 3), ("11.0.0.0/8", None),
            ("12.0.0.0/ 8", 3), ("13.0.0.0/08", 4)]
    expected = ["usable", "shadowed", "host_bits", "bad_length", "bad_length", "bad_length", "bad_length",
                "bad_address", "bad_address", "no_id", "bad_length", "usable"]
    df = spark.createDataFrame(rows, "network string, geoname_id long")
    got = {(r["network"], r["geoname_id"]): r["status"]
           for r in block_validation(df, max_broadcast_rows=max_broadcast_rows).collect()}
    assert [got[r] for r in rows] == expected
    usable = usable_blocks(df).collect()
    assert sorted((r["net"], r["plen"], r["geoname_id"]) for r in usable) == [(167772160, 8, 1), (218103808, 8, 4)]


@pytest.mark.parametrize("max_broadcast_rows", [2_000_000, 0])
def test_invalid_addresses_stay_unmatched_under_a_default_route(spark, max_broadcast_rows):
    blocks = usable_blocks(spark.createDataFrame(EXAMPLE_BLOCKS + [("0.0.0.0/0", 99)],
                                                 "network string, geoname_id long"))
    invalid = ["10.1.1.256", "10.1.2.3.9", "10.1.2", "::1", "", None, " 10.1.2.3", "words"]
    clicks = spark.createDataFrame([(ip,) for ip in invalid + ["11.0.0.0", "10.1.2.3"]], "ip string")
    got = {r["ip"]: r["geoname_id"] for r in
           longest_prefix_join(clicks, blocks, max_broadcast_rows=max_broadcast_rows).collect()}
    assert all(got[ip] is None for ip in invalid)
    assert got["11.0.0.0"] == 99 and got["10.1.2.3"] == 4


def test_two_million_blocks_are_shuffled_and_not_sent_whole(spark):
    blocks = KeyedBlocks(spark.createDataFrame([(16909056, 24, 7), (16842752, 16, 8)], "net long, plen int, geoname_id long"))
    blocks.rows = 2_000_000
    clicks = spark.createDataFrame([("1.2.3.4",), ("1.1.9.9",), ("9.9.9.9",), (None,)], "ip string")
    found = longest_prefix_join(clicks, blocks)
    assert "Generate explode" in found._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {("1.2.3.4", 7), ("1.1.9.9", 8), ("9.9.9.9", None), (None, None)}
