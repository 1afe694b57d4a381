"""Column rules checked against plain Python versions on generated text."""

import datetime as dt
import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickatlas.functions.ipv4 import ip_number
from clickatlas.functions.text import click_day, referrer_host

# PROPERTY_EXAMPLES raises the number of generated batches for a longer search.
SETTINGS = settings(max_examples=int(os.environ.get("PROPERTY_EXAMPLES", "6")), deadline=None,
                    suppress_health_check=list(HealthCheck))

URL_ALPHABET = "htps:/.aAé?=@8 \n-"
SCHEMES = ["http://", "https://", "HTTP://", "ftp://", "http:/", "", " https://"]


def python_host(url):
    if url is None:
        return None
    for scheme in ("http://", "https://"):
        if url.startswith(scheme) and "/" in url[len(scheme):]:
            return url.split("/")[2]
    return url.split("/")[0]


_DIGITS = re.compile(r"[0-9]+")


def python_ip(text):
    if text is None:
        return None
    parts = text.split(".")
    if len(parts) != 4 or not all(_DIGITS.fullmatch(p) for p in parts):
        return None
    octets = [int(p) for p in parts]
    if any(o > 255 for o in octets):
        return None
    return (octets[0] << 24) + (octets[1] << 16) + (octets[2] << 8) + octets[3]


def python_day(text):
    if text is None:
        return None
    head = text[:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head) or head[:4] == "0000":
        return None
    try:
        return dt.date(int(head[:4]), int(head[5:7]), int(head[8:10]))
    except ValueError:
        return None


urls = st.one_of(st.none(), st.builds(lambda s, t: s + t, st.sampled_from(SCHEMES),
                                      st.text(alphabet=URL_ALPHABET, max_size=25)))
octet = st.from_regex(r"[0-9]{1,4}", fullmatch=True)
address_text = st.one_of(
    st.builds(lambda a, b, c, d: f"{a}.{b}.{c}.{d}", octet, octet, octet, octet),
    st.text(alphabet="0123456789.+- a:\n", max_size=18),
    st.builds(lambda a, b, c, d, e: f"{a}.{b}.{c}.{d}{e}", octet, octet, octet, octet,
              st.sampled_from(["", ".1", " ", "\n", "x"])),
)
addresses = st.one_of(st.none(), address_text)
times = st.one_of(
    st.none(),
    st.builds(lambda y, m, d, rest: f"{y:04d}-{m:02d}-{d:02d}{rest}", st.integers(0, 9999), st.integers(0, 13),
              st.integers(0, 32), st.sampled_from(["", " 05:06:07.1", "T05:06:07Z", "x"])),
    st.text(alphabet="0123456789-/: T", max_size=14),
)


@SETTINGS
@given(st.lists(urls, min_size=50, max_size=300))
def test_referrer_host_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "u string")
    got = [r[0] for r in df.select(referrer_host("u")).collect()]
    assert got == [python_host(v) for v in values]


@SETTINGS
@given(st.lists(addresses, min_size=50, max_size=300))
def test_ip_number_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ip string")
    got = [r[0] for r in df.select(ip_number("ip")).collect()]
    assert got == [python_ip(v) for v in values]


@SETTINGS
@given(st.lists(times, min_size=50, max_size=300))
def test_click_day_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(click_day("t")).collect()]
    assert got == [python_day(v) for v in values]


json_scalars = st.one_of(st.none(), st.booleans(), st.integers(-10 ** 12, 10 ** 12),
                         st.floats(-1e6, 1e6, allow_nan=False).map(lambda f: round(f, 3)),
                         st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8))
json_values = st.recursive(json_scalars, lambda inner: st.one_of(st.lists(inner, max_size=3),
                                                               st.dictionaries(st.text(max_size=4), inner,
                                                                               max_size=3)),
                           max_leaves=6)
click_keys = st.sampled_from(["url", "refererUrl", "cookie", "timestamp", "ip", "Cookie", "sessionId"])
click_objects = st.dictionaries(click_keys, st.one_of(st.none(), st.text(max_size=6), json_values), max_size=5)


def _render(value, cut, ascii_only):
    import json
    text = json.dumps(value, ensure_ascii=ascii_only)
    return text[:cut] if cut is not None and cut < len(text) else text


lines = st.builds(_render, st.one_of(click_objects, json_values), st.one_of(st.none(), st.integers(0, 20)),
                  st.booleans())


length_text = st.one_of(st.integers(0, 40).map(str), st.sampled_from(["", "-1", "08", " 8", "8 ", "+8", "x"]))
networks = st.one_of(st.builds(lambda a, length: f"{a}/{length}", address_text, length_text), address_text)


def python_block(network, geoname_id):
    """(net, plen) when a block row is usable, else None."""
    if geoname_id is None or "/" not in network:
        return None
    address, length = network.split("/", 1)
    net = python_ip(address)
    if net is None or not _DIGITS.fullmatch(length) or int(length) > 32:
        return None
    plen = int(length)
    if net % (1 << (32 - plen)):
        return None
    return net, plen


@SETTINGS
@given(st.lists(st.tuples(networks, st.one_of(st.none(), st.integers(1, 5))), min_size=30, max_size=150))
def test_usable_blocks_match_python(spark, rows):
    from clickatlas.operators.blocks import usable_blocks
    df = spark.createDataFrame(rows, "network string, geoname_id long")
    got = {(r["net"], r["plen"]): r["geoname_id"] for r in usable_blocks(df).collect()}
    expected = {}
    for network, gid in rows:
        key = python_block(network, gid)
        if key is not None:
            expected[key] = min(gid, expected.get(key, gid))
    assert got == expected


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["hot"] * 6 + ["a", "b", "c", "d"])), min_size=20, max_size=200),
       st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["hot", "a", "b", "z"])), st.integers(0, 3)),
                max_size=8))
def test_salted_join_equals_plain_join(spark, fact_keys, dim_rows):
    from collections import Counter
    from clickatlas.operators.joins import salted_join
    facts = spark.createDataFrame([(k, i) for i, k in enumerate(fact_keys)], "key string, v long")
    dim = spark.createDataFrame(dim_rows, "key string, d long")
    for how in ("inner", "left"):
        plain = Counter(tuple(r) for r in facts.join(dim, "key", how).select("key", "v", "d").collect())
        salted = Counter(tuple(r) for r in salted_join(facts, dim, "key", how, hot_share=0.2, salts=4)
                         .select("key", "v", "d").collect())
        assert plain == salted


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.integers(0, 10 ** 6)), min_size=1, max_size=120,
                unique=True))
def test_dense_index_numbers_rows_in_order(spark, rows):
    from clickatlas.operators import indexing
    original = indexing.CHUNK_ROWS
    indexing.CHUNK_ROWS = 7
    try:
        df = spark.createDataFrame(rows, "_file string, _row long").repartition(5)
        got = [(r["_file"], r["_row"], r["n"]) for r in indexing.dense_index(df, "n").collect()]
    finally:
        indexing.CHUNK_ROWS = original
    ordered = sorted(rows)
    assert sorted(got, key=lambda t: t[2]) == [(f, r, i) for i, (f, r) in enumerate(ordered)]
