"""Manifests, phrases, the n-gram join and packing against brute force on small made-up rows."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from clickatlas.llm import line_dedup, merkle_manifest, ngram_join, phrases, sequence_packing, similar_texts, warc_archives

ODD = "doc_id long, text string, lang string, source string, n_chars long, _text string, leaf_ string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("n", [1, 2, 3, 5, 8, 13])
def test_every_witness_leads_to_the_root(n):
    leaves, tree = [digest(str(i)) for i in range(n)], merkle_manifest.WitnessTree()
    for leaf in leaves:
        tree.append(leaf)
    root = tree.close()
    assert root == plain_root(leaves)
    for leaf, witness in zip(leaves, tree.witnesses):
        for step in witness:
            leaf = digest(step[1:], leaf) if step.startswith(merkle_manifest.LEFT) else digest(leaf, step[1:])
        assert leaf == root


def test_manifest_of_small_blocks_equals_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "BLOCK_BITS", 2)
    rows = [(i, lang, digest(str(i), str(lang))) for lang, n in ((None, 3), ("de", 37), ("", 1), ("é", 4)) for i in range(n)]
    random.Random(1).shuffle(rows)
    df = merkle_manifest.with_witnesses(spark.createDataFrame(rows, "doc_id long, lang string, leaf string"))
    got = df.withColumn("folded", merkle_manifest.fold(df["leaf"], df["witness"])).collect()
    roots = {lang: plain_root([leaf for _, name, leaf in sorted(rows, key=lambda r: r[0]) if name == lang])
             for lang in (None, "", "de", "é")}
    assert len(got) == len(rows) and {r["folded"] for r in got} == {r["root"] for r in got} == {plain_root(list(roots.values()))}
    assert all(r["subroot"] == roots[r["lang"]] for r in got)


def test_quotient_filters_keep_every_count():
    rng = np.random.default_rng(4)
    for bits in (1, 7, 31, 50):
        numbers = np.unique(rng.integers(0, 1 << bits, 500, dtype=np.uint64))
        mixed = phrases.permute(numbers, bits)
        assert len(np.unique(mixed)) == len(numbers) and (phrases.unpermute(mixed, bits) == numbers).all()
        entries, counts = np.sort(mixed), rng.integers(1, 3, len(mixed)) ** 40
        back = phrases.unpack_filter(phrases.pack_filter(entries, counts, bits), bits)
        assert (back[0] == entries).all() and (back[1] == counts).all()


def plain_phrases(rows, min_count, top):
    found, total = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inside = {p[i:j] for p, a in often.items() for i, j in itertools.combinations(range(len(p) + 1), 2)
                  if 1 < j - i < len(p) and often[p[i:j]] == a}
        scored = []
        for p in often.keys() - inside:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("sent", [100, 0])
def test_phrases_equal_a_plain_count(spark, monkeypatch, sent):
    monkeypatch.setattr(phrases, "SENT_WORDS", sent)
    monkeypatch.setattr(phrases, "SENT_SEQUENCES", sent)
    rng = random.Random(6)
    rows = [(" ".join(rng.choice(["New", "york", "city", "a", "B", "é ", "x.", "y,\tz", "\n"]) for _ in range(60)),
             rng.choice(["en", "de", None])) for _ in range(40)]
    rows += [(None, "en"), ("", "fr"), ("a a a a a a", "fr")]
    got = phrases.mine_phrases(spark.createDataFrame(rows, "text string, lang string"), min_count=4, top=30)
    assert sorted(map(tuple, got.collect())) == plain_phrases(rows, 4, 30)


def test_the_join_misses_no_pair(spark, monkeypatch):
    # Made-up documents: a passage that all share, copies with changed words, and odd rows.
    monkeypatch.setattr(similar_texts, "BLOCK_TEXTS", 3)
    rng, shared, rows = random.Random(2), " ".join(f"s{i}" for i in range(20)), []
    for _ in range(10):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(5, 120))]
        for _ in range(rng.randrange(1, 8)):
            copy = list(words)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            rows.append((len(rows), f"{shared} {' '.join(copy)}"))
    rows += [(900, None), (901, " \n"), (902, "one two"), (903, "ONE two"), (904, "one"), (905, "a b c d e"), (906, "a b c d e a b c d e")]

    def grams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: grams(t) for i, t in rows}
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {k: low if v == high else v for k, v in component.items()}
    got = ngram_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {i: (len(sets[i]), component[i]) for i in sets}


def test_bitmaps_never_hide_an_overlap():
    rng = np.random.default_rng(5)
    for _ in range(300):
        base = rng.integers(0, 1 << 63, rng.integers(1, 200), dtype=np.uint64)
        a, b = (np.unique(np.append(base, rng.integers(0, 1 << 63, rng.integers(0, 40), dtype=np.uint64))) for _ in range(2))
        if similar_texts.similar(a, b, 80):
            bits = [np.frombuffer(similar_texts.bitmap(x, 80), dtype=np.uint8) for x in (a, b)]
            width = min(map(len, bits))
            bits = [similar_texts.folded(x, width) for x in bits]
            assert similar_texts.may_link(len(a), bits[0], np.array([len(b)]), bits[1][None], 80)[0]
            assert abs(similar_texts.size_band(len(a), 80) - similar_texts.size_band(len(b), 80)) <= 1


def test_full_pieces_stand_alone_and_all_others_leave_no_gap(spark):
    lengths = [10] * 7 + [3, 4, 5, 6, 7, 2, 9, 1]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    held = {}
    for r in sequence_packing.pack_pieces(pieces, capacity=10).collect():
        held.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in held.values():
        ends = list(itertools.accumulate(n for _, n in sorted(places)))
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 10
    assert sum(map(len, held.values())) == len(lengths) and len(held) == 7 + 4


def test_empty_tables_give_empty_results(spark, scratch):
    empty = spark.createDataFrame([], ODD)
    assert merkle_manifest.with_witnesses(empty.withColumn("leaf", empty["text"])).isEmpty()
    assert phrases.mine_phrases(empty).isEmpty() and ngram_join.join_similar(empty).isEmpty()
    pages = spark.createDataFrame([], "id long, uri string, payload string")
    assert warc_archives.write_archives(warc_archives.with_revisits(pages), f"{scratch}/no-archives").isEmpty()
    assert warc_archives.read_archives(spark, f"{scratch}/no-archives").isEmpty()


def test_a_payload_of_a_third_of_all_pages_is_stored_once(spark, scratch):
    rows = [(i, f"u{i}", "common" if i % 3 == 0 else f"page {i}") for i in range(300)]
    df = warc_archives.with_revisits(spark.createDataFrame(rows, "id long, uri string, payload string"))
    warc_archives.write_archives(df, f"{scratch}/common")
    read = warc_archives.read_archives(spark, f"{scratch}/common").collect()
    assert Counter((r["record_type"], r["refers_to"]) for r in read) == {("response", None): 201, ("revisit", 297): 99}


def test_pipeline_stages_take_nulls_repeated_ids_and_no_rows(spark):
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, "a b c", "en", "s", 5), (1, "a b c", "en", "s", 5), (2, None, None, None, None), (None, "", "xx", "s", 0)]
    for data in (rows, []):
        docs = spark.createDataFrame(data, kind)
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, "")
            assert out.count() <= len(data)
            assert name == "packing" or set(out.columns) == set(docs.columns)
    assert line_dedup.remove_boilerplate(spark.createDataFrame(rows, kind)).count() == 4
