"""Token ids, counts and packing against the tokenizers library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from clickatlas.llm import pair_index_bpe, queries, sequence_packing, token_counts

# Made-up texts with odd white space, signs, contractions and an added token.
SIGNS = " \n'stlr\xa0aé1#　\x1c"
RANDOM = random.Random(4)
TEXTS = ["", " ", "a | b |c| the|x |", "a  b   c\n\n d\n e", "it's ''s  'sfoo we'll'll", "aaaaaaa" * 40, "<|endoftext|> x<|endoftext|>",
         *("".join(RANDOM.choice(SIGNS) for _ in range(40)) for _ in range(200)), "the quick brown fox " * 4000]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate([*TEXTS, None])), "id long, text string")


def expected(name):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return library, [library.encode(t, add_special_tokens=False).ids for t in TEXTS] + [[]]


def test_encoding_and_decoding_equal_the_library(texts):
    path = queries.vocabulary_file("byte_bpe_50k.json")
    library, ids = expected("byte_bpe_50k.json")
    df = texts.withColumn("ids", pair_index_bpe.encode_texts(F.col("text"), path))
    rows = df.withColumn("back", pair_index_bpe.decode_ids(F.col("ids"), path)).orderBy("id").collect()
    assert [list(r["ids"]) for r in rows] == ids
    assert [r["back"] for r in rows] == [library.decode(i, skip_special_tokens=False) for i in ids]


def test_counts_equal_the_library(texts):
    path = queries.vocabulary_file("byte_bpe_50k.json")
    rows = texts.select("id", token_counts.count_tokens(F.col("text"), path).alias("n")).orderBy("id").collect()
    assert [r["n"] for r in rows] == [len(i) for i in expected("byte_bpe_50k.json")[1]]


@pytest.mark.parametrize("chunk", [3, 7, 16])
def test_chunks_compose_to_the_whole_text(chunk):
    counts = token_counts._counts(queries.vocabulary_file("byte_bpe_50k.json"))
    for text in TEXTS[:100]:
        if "<|" not in text:
            assert counts.count(text, chunk_chars=chunk) == counts.count(text)


def test_words_share_the_ids_of_their_letters():
    words = sequence_packing.WordIds(queries.vocabulary_file("word_bpe_49k.json"))
    end, comma = (e.ids for e in words._tokenizer.encode_batch(["end", ","], add_special_tokens=False))
    found = words.encode(pa.array(["End", "end,", "END", "end"])).to_pylist()
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [end, end + comma, end, end]
    assert set(words._ids) == {"end", ",", ""}


def test_runs_of_any_letter_equal_the_library():
    # Made-up words. Some of these letters turn into a letter and a mark, or have two small forms.
    letters = [c for c in map(chr, [*range(33, 0x250), *range(0x370, 0x400), 0x958, 0x1E9E, 0x212A, 0x212B, 0xFB1D]) if c.strip()]
    texts = [f"{c}. x{c}... {c}x, {c}{c} X{c}'s J\u030c{c}! {c}\u0301." for c in letters] + ["", None, "  ", "a " * 99]
    words = sequence_packing.WordIds(queries.vocabulary_file("word_bpe_49k.json"))
    cut = sequence_packing._cut_runs(pa.array(["left out", *texts])[1:], words, bytes(4), 40).to_pylist()
    library = words._tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(b"".join(pieces), "<u4").tolist() for pieces in cut] == [[*e.ids, 0] for e in library]
    assert all(len(piece) == 40 for pieces in cut for piece in pieces[:-1])
    assert all(0 < len(pieces[-1]) <= 40 for pieces in cut)


@pytest.mark.parametrize("splitter", [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.BertPreTokenizer()])
@pytest.mark.parametrize("options", [{}, {"end_of_word_suffix": "</w>"}])
def test_vocabularies_that_keep_case_or_signs_equal_the_library(tmp_path, splitter, options):
    tokens = [c + end for end in ("", "</w>") for c in "aAbB.,"]
    library = Tokenizer(models.BPE({token: i for i, token in enumerate(tokens)}, [], **options))
    library.pre_tokenizer = splitter
    library.save(str(tmp_path / "small.json"))
    texts = ["aB. Ab, a.b b", "A a", "", "B., .a"]
    words = sequence_packing.WordIds(str(tmp_path / "small.json"))
    cut = sequence_packing._cut_runs(pa.array(texts), words, b"", 4000).to_pylist()
    assert [np.frombuffer(b"".join(pieces), "<u4").tolist() for pieces in cut] == [library.encode(t).ids for t in texts]


def test_texts_are_encoded_in_blocks_of_a_bounded_size(monkeypatch):
    monkeypatch.setattr(sequence_packing, "BLOCK_BYTES", 10)
    texts = pa.array(["a" * 4, None, "b" * 4, "c" * 30, "", "d" * 4, "e" * 4])
    blocks = list(sequence_packing._blocks(texts))
    assert pa.concat_arrays(blocks).equals(texts)
    assert len(blocks) > 2 and all(sum(len(t or "") for t in b.to_pylist()[1:]) < 10 for b in blocks)


def test_packed_pieces_are_whole_and_gapless(texts):
    runs = texts.select("id", sequence_packing.token_pieces(
        F.col("text"), queries.vocabulary_file("word_bpe_49k.json"), 64).alias("pieces"))
    placed = sequence_packing.pack_sequences(sequence_packing.one_row_per_piece(runs, "pieces", 64), 2, 64).collect()
    ids = expected("word_bpe_49k.json")[1]
    found, sequences = {}, {}
    for r in sorted(placed, key=lambda r: (r["id"], r["piece"])):
        assert r["start"] == len(found.setdefault(r["id"], [])) and r["length"] == len(r["ids"]) // 4 <= 64
        found[r["id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert [found[i] for i in range(len(ids))] == [[*i, 0] for i in ids]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_local_search_empties_a_sequence_that_best_fit_leaves():
    bins = sequence_packing._Bins(np.array([5, 4, 4, 3, 2, 2]), 10)
    bins.items, bins.fill = [[0, 1], [2, 3], [4, 5]], [9, 7, 4]
    bins.improve()
    assert sorted(f for f in bins.fill if f) == [10, 10]


def test_local_search_reaches_past_many_sequences_with_unusable_gaps():
    # 80 fuller sequences have room for nothing; only the emptier ones after them can take the last items.
    bins = sequence_packing._Bins(np.array([99] * 80 + [60, 60, 40, 40]), 100)
    bins.items, bins.fill = [*([i] for i in range(80)), [80], [81], [82, 83]], [99] * 80 + [60, 60, 80]
    bins.improve()
    assert sorted(f for f in bins.fill if f) == [99] * 80 + [100, 100]
