"""URL rules, archives and page text on small made-up pages."""

import random
import re

import pytest

from clickatlas.llm import page_blocks, page_text, url_filters, warc_archives

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/a", "allow"), ("com", "/de/", "block")]


def test_the_longest_rule_wins(spark):
    urls = ["http://a.Example.org/es/x?y", "http://example.org/es/ab", "https://x.com/de/1", "http://com/de/", "nothing",
            "http://badexample.org/es/", "http://x.com/DE/", "http://org", None, "a://b://c/d", "http://x.com/de/1"]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    judged = url_filters.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert len(judged) == len(urls)
    for r in judged:
        rest = r["url"].split("://", 1)[1] if "://" in (r["url"] or "") else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        fits = [(len(h + p), h + p, v) for h, p, v in RULES if f".{host.lower()}".endswith(f".{h}") and path.startswith(p)]
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host.lower(), path, *(max(fits)[1:] if fits else (None, "allow")))


def test_columns_named_like_the_verdict_are_replaced(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://x.com/de/", 1, "old")], "path string, site long, Verdict string")
    judged = url_filters.judge_urls(pages, rules, "path")
    assert judged.columns == ["site", "host", "path", "rule", "verdict"]
    assert tuple(judged.first()) == (1, "x.com", "/de/", "com/de/", "block")


def test_archives_read_back_what_was_written(spark, scratch):
    pages = [(1, "http://a/ b\n", "same"), (2, None, "same"), (3, "u", ""), (4, "u", ""), (5, "é", "ü" * 90_000), (None, "n", "x")]
    df = spark.createDataFrame(pages, "id long, uri string, payload string")
    folder = f"{scratch}/archives"
    assert warc_archives.write_archives(warc_archives.with_revisits(df), folder).agg({"records": "sum"}).first()[0] == 6
    got = {r["record_id"]: r for r in warc_archives.read_archives(spark, folder).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None),
        None: ("response", None)}
    for i, uri, payload in pages:
        assert (got[i]["target_uri"], got[i]["payload_bytes"]) == (uri, len(payload.encode()))
        assert got[i]["payload_digest"] == warc_archives.payload_digest(payload.encode())
        assert got[i]["payload"] == (None if got[i]["refers_to"] else payload)


def test_damaged_archives_are_errors():
    record = warc_archives.write_record(1, "u", b"payload", None, "2020-01-01T00:00:00Z")
    archive = warc_archives.compress_archive([record] * 3)
    assert list(warc_archives.read_frames(archive)) == [record] * 3
    with pytest.raises(Exception):
        list(warc_archives.read_frames(archive[:-3]))
    for damaged in (record[:-5], record.replace(b"payload", b"Payload"), b"x" + record):
        with pytest.raises(ValueError):
            warc_archives.parse_record(damaged)


def test_blocks_follow_the_markup():
    page = "<p>a <b>b</b>c<br>d&amp;<p>e<!-- x --><script>'</p>'</script><div class='ad x'><a href='>'>f</a>"
    assert [(b.text, b.linked) for b in page_blocks.leaf_blocks(page)] == [("a bc d&", 0), ("e", 0), ("f", 1)]


def test_broken_markup_and_inline_images():
    def texts(page):
        return [b.text for b in page_blocks.leaf_blocks(page)]

    assert texts("<p>foo<img src=x>bar</p>more<a hre") == ["foobar", "more"]
    for broken in ("<a ", "<div>", "<div a='", "<!-- "):
        assert texts("<p>kept</p>" + broken * 50_000) == ["kept"]
    deep = page_blocks.leaf_blocks("<div>x" * 5_000)
    assert len(deep) == 5_000 and max(len(b.path) for b in deep) == page_blocks.MAX_DEPTH


def test_main_text_of_unseen_pages():
    labeller, rng, right = page_text.trained_labeller(), random.Random(77), 0
    for _ in range(100):
        page, main = page_text.training_page(rng)
        expected = " ".join(b.text for b in page_blocks.leaf_blocks(page) if b.text in main and "title" not in b.path)
        right += page_text.main_texts([page], labeller) == [expected]
    assert right >= 90
    assert page_text.main_texts([None, "", "<p></p>"], labeller) == ["", "", ""]
