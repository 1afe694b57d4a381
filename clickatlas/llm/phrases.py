"""Frequent phrases that hold together: counts of all word sequences, exact and compact.

Sequences grow by one word at a time. Every position of a text carries the id of the
frequent sequence that begins there, so two neighbouring ids name the sequence that is
one word longer, packed into one number. A sequence can only be frequent if both of
these parts are, so rare ones drop out early and no frequent one is lost.

Packed sequences are counted in quotient filters. An invertible permutation spreads
them evenly. The high bits, the quotient, are implied by a sequence's place in the
filter, and the filter stores only the remainder, in full. So counters are small and
nothing collides. Filters of different tasks are sorted alike and merge by adding up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickatlas.llm.tables import stored
from clickatlas.operators.indexing import with_new_ids
from clickatlas.operators.joins import fits_broadcast, salted_join

MAX_WORDS, MIN_COUNT, TOP = 5, 100, 2_000
# Different words or sequences that a task counts before it passes them on, and that one merging task holds on average.
HELD_WORDS, HELD_SEQUENCES = 500_000, 1 << 22
# Most frequent words, or sequences of one length, that are sent to every executor; beyond it ids are joined.
SENT_WORDS, SENT_SEQUENCES = 500_000, 4_000_000
# Words never hold this sign, which stands for all marks that end a piece of text.
BREAK = b"."
_MARKS = bytes.maketrans(b".,;:!?\n\v\f\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b".......... abcdefghijklmnopqrstuvwxyz")


def text_tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, and :data:`BREAK` wherever a mark or a line break ends a piece."""
    return (text or "").encode().translate(_MARKS).replace(BREAK, b" " + BREAK + b" ").split()


class QuotientFilter(NamedTuple):
    """Counts of distinct numbers below 2 ** bits that share their shard, in sorted order of their permuted form."""

    size: int
    quotients: bytes  # for each quotient a one per entry, then a zero
    remainders: bytes  # the low bits of each entry, in whole bytes
    repeated: bytes  # a bit for each entry that counts more than one
    counts: bytes  # the counts of those


def _steps(bits: int) -> tuple[np.uint64, np.uint64, np.uint64, np.uint64]:
    odd, full = 0x9E3779B97F4A7C15, 1 << bits
    return np.uint64(odd % full), np.uint64(pow(odd, -1, full)), np.uint64(full - 1), np.uint64((bits + 1) // 2)


def permute(numbers: np.ndarray, bits: int) -> np.ndarray:
    """A fixed permutation of the numbers below 2 ** bits."""
    factor, _, mask, half = _steps(bits)
    for _ in range(2):
        numbers = (numbers ^ numbers >> half) * factor & mask
    return numbers ^ numbers >> half


def unpermute(numbers: np.ndarray, bits: int) -> np.ndarray:
    """The numbers that :func:`permute` made these from."""
    _, inverse, mask, half = _steps(bits)
    numbers = numbers ^ numbers >> half
    for _ in range(2):
        numbers = numbers * inverse & mask
        numbers ^= numbers >> half
    return numbers


def pack_filter(entries: np.ndarray, counts: np.ndarray, bits: int) -> QuotientFilter:
    """A filter of sorted distinct entries below 2 ** bits."""
    low = max(0, bits - max(1, len(entries)).bit_length())
    places = (entries >> np.uint64(low)).astype(np.int64) + np.arange(len(entries))
    marks = np.zeros(len(entries) + (1 << bits - low), dtype=np.uint8)
    marks[places] = 1
    rest = (entries & np.uint64((1 << low) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-low // 8)]
    many = counts > 1
    return QuotientFilter(len(entries), np.packbits(marks).tobytes(), rest.tobytes(), np.packbits(many).tobytes(),
                          counts[many].astype("<i8").tobytes())


def unpack_filter(packed: QuotientFilter, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The entries and counts of a filter."""
    n = packed.size
    low = max(0, bits - max(1, n).bit_length())
    places = np.flatnonzero(np.unpackbits(np.frombuffer(packed.quotients, dtype=np.uint8)))
    rest = np.zeros((n, 8), dtype=np.uint8)
    width = -(-low // 8)
    rest[:, :width] = np.frombuffer(packed.remainders, dtype=np.uint8).reshape(n, width)
    entries = (places - np.arange(n)).astype(np.uint64) << np.uint64(low) | rest.view("<u8").reshape(n)
    counts = np.ones(n, dtype=np.int64)
    many = np.unpackbits(np.frombuffer(packed.repeated, dtype=np.uint8), count=n).astype(bool)
    counts[many] = np.frombuffer(packed.counts, dtype="<i8")
    return entries, counts


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct entries of several lists, with their counts added up."""
    entries, counts = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
    order = np.argsort(entries, kind="stable")
    entries, counts = entries[order], counts[order]
    starts = np.flatnonzero(np.append(True, entries[1:] != entries[:-1])) if len(entries) else np.zeros(0, dtype=np.int64)
    return entries[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _language(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit("und"))


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of each word per language, as columns lang, word and count; the null word has the sum of all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}

        def rows() -> pa.RecordBatch:
            flat = [(lang, word.decode(), n) for lang, words in found.items() for word, n in words.items() if word != BREAK]
            flat += [(lang, None, sum(n for word, n in words.items() if word != BREAK)) for lang, words in found.items()]
            kinds = (pa.string(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([row[i] for row in flat], kind) for i, kind in enumerate(kinds)],
                                              ["lang", "word", "count"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.setdefault(lang, Counter()).update(text_tokens(text.as_py()))
                if sum(map(len, found.values())) > HELD_WORDS:
                    yield rows()
                    found = {}
        yield rows()

    return (texts.select("lang", "text").mapInArrow(count, "lang string, word string, count bigint")
            .groupBy("lang", "word").agg(F.sum("count").alias("count")))


def joined_ids(positions: DataFrame, ids: DataFrame, key: list[str]) -> DataFrame:
    """Look ids up by a join: columns row and ids from positions with row, at and the key columns; 0 where none is found."""
    found = salted_join(positions, ids.select(*key, "id"), key, "left")
    listed = F.sort_array(F.collect_list(F.struct("at", F.coalesce("id", F.lit(0)).alias("id"))))
    return found.groupBy("row").agg(F.transform(listed, lambda x: x["id"]).alias("ids"))


def word_ids(texts: DataFrame, words: DataFrame) -> DataFrame:
    """The ids of each text's frequent words, as columns row and ids, with 0 for other words and breaks."""
    if not fits_broadcast(words.select("lang", "word", "id"), SENT_WORDS):
        tokens = F.arrow_udf(lambda column: pa.array([[t.decode() for t in text_tokens(x.as_py())] for x in column],
                                                     pa.list_(pa.string())), "array<string>")
        positions = texts.select("row", "lang", F.posexplode(tokens("text")).alias("at", "word"))
        return joined_ids(positions, words, ["lang", "word"])
    known: dict[str, dict[bytes, int]] = {}
    for lang, word, id_ in words.select("lang", "word", "id").collect():
        known.setdefault(lang, {})[word.encode()] = id_
    sent = texts.sparkSession.sparkContext.broadcast(known)

    @F.arrow_udf("array<bigint>")
    def look_up(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for langs, batch in batches:
            yield pa.array([[find(t, 0) for t in text_tokens(text.as_py())] for lang, text in zip(langs.to_pylist(), batch)
                            for find in [sent.value.get(lang, {}).get]], pa.list_(pa.int64()))

    return texts.select("row", look_up("lang", "text").alias("ids"))


def _pairs(ids: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Both ids of every position packed into one number, 0 where one is missing, and the positions of each list's end."""
    flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.uint64)
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    right = np.append(flat[1:], np.uint64(0))[:len(flat)]
    right[ends[ends > 0] - 1] = 0
    return np.where((flat > 0) & (right > 0), flat << np.uint64(bits) | right, np.uint64(0)), ends


def count_sequences(texts: DataFrame, bits: int, min_count: int, shard_bits: int) -> DataFrame:
    """Neighbouring pairs of ids that occur often enough, as columns left, right and count. Ids are below 2 ** bits."""
    bits_left = 2 * bits - shard_bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def filters() -> pa.RecordBatch:
            entries, counts = np.unique(permute(np.concatenate(waiting), 2 * bits), return_counts=True)
            shards = (entries >> np.uint64(bits_left)).astype(np.int64)
            starts = np.flatnonzero(np.append(True, shards[1:] != shards[:-1])) if len(shards) else []
            found = [(int(shards[a]), *pack_filter(entries[a:b] & np.uint64((1 << bits_left) - 1), counts[a:b], bits_left))
                     for a, b in zip(starts, [*starts[1:], len(shards)])]
            kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
            return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)],
                                              ["shard", *QuotientFilter._fields])

        for batch in batches:
            numbers = _pairs(batch.column(0), bits)[0]
            waiting.append(numbers[numbers > 0])
            if sum(map(len, waiting)) > HELD_SEQUENCES:
                yield filters()
                waiting = []
        if waiting:
            yield filters()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, waiting = None, [], 0

        def frequent() -> pa.RecordBatch:
            entries, counts = merged(parts)
            often = counts >= min_count
            numbers = unpermute(entries[often] | np.uint64(shard << bits_left), 2 * bits)
            return pa.RecordBatch.from_arrays(
                [pa.array((numbers >> np.uint64(bits)).astype(np.int64)),
                 pa.array((numbers & np.uint64((1 << bits) - 1)).astype(np.int64)), pa.array(counts[often])],
                ["left", "right", "count"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != shard and parts:
                    yield frequent()
                    parts, waiting = [], 0
                shard = row[0]
                parts.append(unpack_filter(QuotientFilter(*row[1:]), bits_left))
                waiting += row[1]
                if waiting > 2 * HELD_SEQUENCES:
                    parts, waiting = [merged(parts)], 0
        if parts:
            yield frequent()

    kind = "shard bigint, size bigint, quotients binary, remainders binary, repeated binary, counts binary"
    return (texts.select("ids").mapInArrow(count, kind).repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(merge, "left bigint, right bigint, count bigint"))


def sequence_ids(texts: DataFrame, sequences: DataFrame, bits: int) -> DataFrame:
    """The ids of the longer sequences at each position, as columns row and ids; 0 where none begins."""
    if not fits_broadcast(sequences.select("left", "right", "id"), SENT_SEQUENCES):
        positions = texts.select("row", "ids", F.posexplode("ids").alias("at", "left"))
        return joined_ids(positions.select("row", "at", "left", F.get("ids", F.col("at") + 1).alias("right")), sequences,
                          ["left", "right"])
    table = sequences.select("left", "right", "id").toPandas().to_numpy(dtype=np.uint64).reshape(-1, 3)
    numbers = table[:, 0] << np.uint64(bits) | table[:, 1]
    order = np.argsort(numbers)
    sent = texts.sparkSession.sparkContext.broadcast((numbers[order], table[order, 2].astype(np.int64)))

    @F.arrow_udf("array<bigint>")
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        numbers, ids = sent.value
        for batch in batches:
            found, ends = _pairs(batch, bits)
            longer = np.zeros(len(found), dtype=np.int64)
            there = np.flatnonzero(found)
            at = np.minimum(np.searchsorted(numbers, found[there]), len(numbers) - 1)
            longer[there] = np.where(numbers[at] == found[there], ids[at], 0)
            # One gap says as much as many.
            kept = np.append(True, (longer[1:] > 0) | (longer[:-1] > 0))[:len(longer)]
            ends = np.append(0, np.cumsum(kept))[np.append(0, ends)]
            yield pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(longer[kept]))

    return texts.select("row", look_up("ids").alias("ids"))


def _lowest_cut(heads: str, tails: str) -> Column:
    """Score, length of the first part and both counts of the cut that scores lowest; columns count and n are used."""
    whole = "cast(1000 as decimal(4,0)) * cast(count as decimal(17,0)) * cast(n as decimal(17,0))"
    parts = "cast(h.l as decimal(19,0)) * cast(h.r as decimal(19,0))"
    return F.expr(f"array_min(transform(zip_with({heads}, {tails}, (l, r) -> struct(l, r)), "
                  f"(h, k) -> struct(({whole}) div ({parts}) as score, k, h.l as l, h.r as r)))")


def mine_phrases(documents: DataFrame, text_column: str = "text", language_column: str = "lang", max_words: int = MAX_WORDS,
                 min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, count, l, r, n and score.

    A phrase has 2 to ``max_words`` words within a piece of text and occurs at least
    ``min_count`` times, overlaps included. Its score is 1000 * count * n / (l * r),
    rounded down, where l and r count its two parts at the cut that scores lowest and n
    all words of the language. A phrase that only ever occurs inside one longer phrase
    is left out. A null language is ``und``; null and empty texts have no words.
    """
    texts = documents.select(_language(language_column).alias("lang"), F.col(text_column).alias("text")).withColumn(
        "row", F.monotonically_increasing_id())
    counted = stored(count_words(texts).where((F.col("count") >= min_count) | F.col("word").isNull()), "words")
    totals = counted.where("word is null").select("lang", F.col("count").alias("n"))
    words = stored(with_new_ids(counted.where("word is not null"), "id", 1), "word-ids")
    shorter = words.select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "count",
                           F.array().cast("array<bigint>").alias("heads"), F.array().cast("array<bigint>").alias("tails"))
    size, all_words = words.count(), totals.agg(F.sum("n")).first()[0] or 0
    ids = stored(word_ids(texts, words), "text-ids") if size else None
    phrases = shorter.withColumn("inside", F.lit(False)).limit(0)
    for length in range(2, max_words + 1):
        if not size:
            break
        bits = size.bit_length()
        shard_bits = min(2 * bits - 1, (all_words // HELD_SEQUENCES + 1).bit_length())
        found = stored(count_sequences(ids, bits, min_count, shard_bits), "sequences")
        longer = stored(with_new_ids(found, "id", 1), "sequence-ids")
        size = longer.count()
        left = shorter.select(F.col("id").alias("left"), "lang", "phrase", F.col("count").alias("head"), "heads")
        right = shorter.select(F.col("id").alias("right"), "last", F.col("count").alias("tail"), "tails")
        described = stored(longer.join(left, "left").join(right, "right").select(
            "id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "count",
            F.concat("heads", F.array("head")).alias("heads"), F.concat(F.array("tail"), "tails").alias("tails"),
            "left", "right", "head", "tail"), f"phrases-{length}")
        if length > 2:
            # A phrase inside a longer one of equal count is also inside one that is a single word longer.
            inside = (described.where("count = head").select(F.col("left").alias("id"))
                      .union(described.where("count = tail").select(F.col("right").alias("id"))).distinct())
            phrases = phrases.union(shorter.join(inside.withColumn("inside", F.lit(True)), "id", "left").select(
                *shorter.columns, F.coalesce("inside", F.lit(False))))
        shorter = described.drop("left", "right", "head", "tail")
        if size and length < max_words:
            ids = stored(sequence_ids(ids, longer, bits), "text-ids")
    phrases = phrases.union(shorter.where(F.size("heads") > 0).withColumn("inside", F.lit(False)))
    scored = (phrases.where("not inside").join(totals, "lang").withColumn("cut", _lowest_cut("heads", "tails"))
              .select("lang", "phrase", "count", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("count"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "count", "l", "r", "n", "score")
