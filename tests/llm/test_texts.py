"""Near duplicates, line removal, quality counts and fingerprints against brute force on small rows."""

import collections
import hashlib
import itertools
import random
import re

import pytest

from clickatlas.llm import fingerprints, line_dedup, near_duplicates, quality_rules, similar_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(900, ""), (901, " \n "), (902, None), (None, "one two three"), (903, "One TWO three"), (904, "two"), (905, "two")]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: originals, copies with a few changed words, exact copies and odd rows."""
    rng, out = random.Random(5), []
    for _ in range(12):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(20, 90))]
        for _ in range(rng.randrange(1, 7)):
            copy = list(words)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            out.append((len(out), " ".join(copy)))
    return out + ODD


def test_near_duplicates_equal_all_pairs(spark, rows):
    def grams(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {i: grams(t) for i, t in rows if i is not None}
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {k: low if v == high else v for k, v in component.items()}
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85)
    got = {r["doc_id"]: tuple(r)[1:] for r in found.collect()}
    assert got.pop(None) == (1, 903, False)
    assert got == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def test_blocks_of_a_large_group_give_the_same_links(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = sorted(map(str, near_duplicates.near_duplicates(docs).collect()))
    monkeypatch.setattr(similar_texts, "BLOCK_TEXTS", 2)
    monkeypatch.setattr(similar_texts, "LEADER_TEXTS", 2)
    monkeypatch.setattr(similar_texts, "WANTED_ROWS", 0)
    assert sorted(map(str, near_duplicates.near_duplicates(docs).collect())) == whole


def test_lines_on_many_sites_go(spark):
    body = "a line of its own that is long enough to stay {}"
    docs = [(i, f"Menu\n{body.format(i)}\n\n Menu ", f"s{i}") for i in range(6)] + [(7, None, "s1"), (8, "Menu", None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_boilerplate(df).collect()}
    assert got == {**{i: body.format(i) + "\n" for i in range(6)}, 7: None, 8: ""}


def test_an_article_copied_with_edits_to_many_sites_stays_whole(spark):
    # Made-up texts: an article of 12 lines with one edited line on each of 6 sites, and a menu line on every page.
    rng = random.Random(8)

    def page(n):
        return [" ".join(f"w{rng.randrange(9999)}" for _ in range(12)) for _ in range(n)]

    article = page(12)
    copies = ["\n".join([*article[:i], f"edited {i}", *article[i + 1:]]) for i in range(6)]
    bodies = copies + ["\n".join(page(8)) for _ in range(6)]
    df = spark.createDataFrame([(i, f"Menu\n{b}", f"s{i % 6}") for i, b in enumerate(bodies)],
                               "doc_id long, text string, source string")
    assert {r["doc_id"]: r["text"] for r in line_dedup.remove_boilerplate(df).collect()} == dict(enumerate(bodies))


def test_a_page_made_mostly_of_boilerplate_loses_it(spark):
    # Made-up texts: a notice on 6 long pages and on a short one.
    notice = "this notice stands on every page of all these sites and is long"
    own = [" ".join(f"p{i}w{n}" for n in range(60)) for i in range(6)] + ["few own words"]
    # The columns carry names that the function might use itself.
    df = spark.createDataFrame([(i, f"{notice}\n{o}", f"s{i}", i) for i, o in enumerate(own)],
                               "_text long, text string, source string, removed long")
    got = line_dedup.remove_boilerplate(df)
    assert got.columns == df.columns
    assert {r["_text"]: (r["text"], r["removed"]) for r in got.collect()} == {i: (o, i) for i, o in enumerate(own)}


@pytest.mark.parametrize("position_bits", [24, 3])
def test_quality_counts_equal_a_plain_count(spark, rows, monkeypatch, position_bits):
    monkeypatch.setattr(quality_rules, "_POSITION_BITS", position_bits)
    texts = [t for _, t in rows] + ["a b c " * 30, "x # y\nx # y\n\nz", "a a a a"]
    df = quality_rules.with_counts(spark.createDataFrame([(t,) for t in texts], "text string"))
    for r in df.collect():
        words = WORD.findall(r["text"] or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in (r["text"] or "").split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_quality_rules_accept_any_column_names(spark):
    good = " ".join(f"the word{i} of" for i in range(60))
    df = spark.createDataFrame([(good, "en", 7, "a"), ("# " * 200, "en", 8, "b"), (None, None, 9, "c")],
                               "_words string, N_words string, kept long, _lines string")
    judged = quality_rules.with_verdict(df, "_words", "N_words")
    assert judged.columns == ["_words", "_lines", *quality_rules.ADDED]
    assert {r["_lines"]: r["n_words"] for r in judged.collect()} == {"a": 180, "b": 200, "c": 0}
    passed = quality_rules.passing(df, "_words", "N_words")
    assert passed.columns == df.columns and not {r["kept"] for r in passed.collect()} & {8, 9}


def test_an_empty_table_gives_an_empty_result(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality_rules.with_verdict(empty).isEmpty() and line_dedup.remove_boilerplate(empty).isEmpty()
    assert near_duplicates.near_duplicates(empty).isEmpty() and fingerprints.compare_with_next(empty).isEmpty()


def test_every_document_meets_the_next_one(spark, rows, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_DOCUMENTS", 5)
    df = fingerprints.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string"))
    ordered = sorted(((i if i is not None else -1, t or "") for i, t in rows))
    expected = {}
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        expected[i] = (len(text), hashlib.sha256(edited.encode()).hexdigest())
    got = {(-1 if r["doc_id"] is None else r["doc_id"]): r for r in df.collect()}
    assert {i: (r["n_chars"], r["edited_sha256"]) for i, r in got.items()} == expected
    assert got[904]["fingerprint"] == got[905]["fingerprint"] != "" and got[904]["near_next"] == 1


def test_one_other_text_does_not_bring_a_large_group_along_with_each_tile(spark):
    tiles = spark.range(20).selectExpr("id as tile", "7 as upper").crossJoin(spark.range(41))
    components = spark.range(40).selectExpr("id", "0L as component")
    blocks = similar_texts._blocks_apart(tiles, components).collect()
    # All 41 texts once, and the one outside the group once more as the stray that meets them.
    assert sorted((row["id"], row["stray"]) for row in blocks) == sorted([(i, False) for i in range(41)] + [(40, True)])
