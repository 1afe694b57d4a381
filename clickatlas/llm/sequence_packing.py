"""Packing documents into training sequences of a fixed length, with few sequences and no gaps between documents.

Documents become runs of token ids closed by an end id. Only runs longer than a
sequence are cut. Placement needs the lengths alone. They are dealt to groups of
a bounded size; each group starts from a best-fit packing and then improves it by
local search: between sequences with room left, it exchanges one document for
one, or two for one, or moves a document, always so that the sum of squared fills
grows. The fullest sequences close, the emptiest drain, and empty ones go.
"""

from __future__ import annotations

import functools
import os
import string
from collections.abc import Iterator
from itertools import chain, combinations_with_replacement, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
# Documents that one task packs together. Each group wastes about half a sequence.
GROUP_ITEMS = 8_192
# Words whose ids a task keeps; beyond it the store starts anew.
KEPT_WORDS = 400_000
# Bytes of text that are encoded together, beside the first text, which may be longer.
BLOCK_BYTES = 8_000_000
# Words that are encoded as one text.
LINE_WORDS = 100
# A word of Latin letters, and the signs after it.
LETTERS_AND_SIGNS = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<signs>[!-/:-@\[-`{-~]*)$"


class WordIds:
    """Ids of each word in little-endian 32-bit form. Words stand between ASCII white space.

    The vocabulary drops white space and never joins across it, so the ids of a
    text are those of its words in a row. Where it also ignores case and never joins
    a letter and the sign after it, "End", "end." and "end," share the ids of "end".
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._ids: dict[str, bytes] = {}
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        normalizer, splitter, capitals = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer, string.ascii_uppercase
        self._shares = (normalizer is not None and normalizer.normalize_str(capitals) == capitals.lower()
                        and splitter is not None
                        and all(len(splitter.pre_tokenize_str("a" + sign)) == 2 for sign in string.punctuation))
        # Whether an id ends a run of letters, in vocabularies that tell.
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_run = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_run[[number for token, number in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _encode_alone(self, words: list[str]) -> list[bytes]:
        """The ids of words of any form."""
        found = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(encoding.ids, dtype="<u4").tobytes() for encoding in found]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """The ids of words of letters alone, which are encoded in lines. That costs less than one by one."""
        lines = [words[at:at + LINE_WORDS] for at in range(0, len(words), LINE_WORDS)]
        found = self._tokenizer.encode_batch_fast([" ".join(line) for line in lines], add_special_tokens=False)
        encoded: list[bytes] = []
        for line, encoding in zip(lines, found):
            ids = np.array(encoding.ids, dtype="<u4")
            ends = (4 * np.flatnonzero(self._ends_run[ids]) + 4).tolist()
            if len(ends) == len(line):
                encoded += map(ids.tobytes().__getitem__, map(slice, [0, *ends[:-1]], ends))
            else:  # a letter's normal form holds a mark, which is a run of its own
                encoded += self._encode_alone(line)
        return encoded

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words."""
        letters: list[str] = []
        others: list[str] = []
        in_lines = bool(self._ends_run.any())
        for word in words:
            if word not in self._ids:
                (letters if in_lines and word.isalpha() else others).append(word)
        self._ids.update(zip(letters, self._encode_letters(letters)))
        self._ids.update(zip(others, self._encode_alone(others)))

    def encode(self, words: pa.Array) -> pa.Array:
        """The ids of each word."""
        if len(self._ids) > KEPT_WORDS:
            self._ids.clear()
        found = pc.extract_regex(words, LETTERS_AND_SIGNS if self._shares else "^(?P<letters>)(?P<signs>)$")
        letters = pc.coalesce(pc.utf8_lower(pc.struct_field(found, "letters")), words)
        signs = pc.struct_field(found, "signs").fill_null("")
        parts = pa.concat_arrays([letters, signs]).dictionary_encode()
        names = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(names)
        ids = pa.array([self._ids[name] for name in names], pa.binary()).take(parts.indices)
        return pc.binary_join_element_wise(ids[:len(words)], ids[len(words):], b"")


@functools.lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of about :data:`BLOCK_BYTES`."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES)) + 1
    for begin, end in pairwise([0, *cuts.tolist(), len(texts)]):
        yield texts.slice(begin, end - begin)


def _cut_runs(texts: pa.Array, words: WordIds, end: bytes, width: int) -> pa.Array:
    """The ids of each text with ``end`` after them, in pieces of at most ``width`` bytes."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    found = split.flatten().dictionary_encode()
    ids = pa.concat_arrays([words.encode(found.dictionary), pa.array([end], pa.binary())])
    ends = split.offsets.to_numpy()[1:]
    runs = ids.take(pa.array(np.insert(found.indices.to_numpy(), ends, len(found.dictionary))))
    # The runs lie end to end in one buffer, so cutting them only takes new offsets into it.
    after = np.cumsum(pc.binary_length(runs).to_numpy(), dtype=np.int64)[ends + np.arange(len(ends))]
    starts = np.append(0, after[:-1])
    counts = -(-(after - starts) // width)
    first = np.cumsum(counts) - counts
    cuts = np.repeat(starts - first * width, counts) + width * np.arange(counts.sum())
    offsets = pa.py_buffer(np.append(cuts, after[-1]).astype(np.int32))
    pieces = pa.Array.from_buffers(pa.binary(), len(cuts), [None, offsets, runs.buffers()[2]])
    return pa.ListArray.from_arrays(pa.array(np.append(first, len(cuts)), pa.int32()), pieces)


def token_pieces(text: Column, vocabulary_file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> Column:
    """The token ids of each text and the end id after them, cut into pieces of at most ``capacity`` tokens.

    An array of binaries that hold little-endian unsigned 32-bit ids. Only the last
    piece is shorter than ``capacity``. For vocabularies of the ``tokenizers``
    library that drop white space. A null or empty text is the end id alone.
    """
    end, width = int(end_id).to_bytes(4, "little"), 4 * capacity

    @F.arrow_udf("array<binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _word_ids(vocabulary_file)
        for batch in batches:
            cut = [_cut_runs(block, words, end, width) for block in _blocks(batch) if len(block)]
            yield pa.concat_arrays([pa.array([], pa.list_(pa.binary())), *cut])

    return encode(text)


def one_row_per_piece(documents: DataFrame, pieces: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per element of the array ``pieces``: piece, start, length and its ids in ``ids``, beside the other columns."""
    others = [F.col(f"`{c}`") for c in documents.columns if c != pieces]
    # A plain explode first filters out empty arrays, and that filter would encode every text a second time.
    return (documents.select(*others, F.posexplode_outer(pieces).alias("piece", "ids"))
            .withColumn("start", F.col("piece").cast("long") * capacity)
            .withColumn("length", F.expr("cast(octet_length(ids) div 4 as bigint)")))


class _Bins:
    """Sequences under construction: the items of each, and its fill."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths.tolist(), capacity
        self.items: list[list[int]] = []
        self.fill: list[int] = []

    def best_fit(self) -> None:
        """Place items from the longest down, each where the least room remains."""
        by_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        rooms = 0  # bit r is set while a sequence has room r
        for item in sorted(range(len(self.lengths)), key=self.lengths.__getitem__, reverse=True):
            size = self.lengths[item]
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                at = by_room[room].pop()
                if not by_room[room]:
                    rooms &= ~(1 << room)
                self.items[at].append(item)
                self.fill[at] += size
            else:
                room, at = self.capacity, len(self.items)
                self.items.append([item])
                self.fill.append(size)
            by_room[room - size].append(at)
            rooms |= 1 << room - size

    def fewest(self) -> int:
        """A number of sequences that no packing can go below."""
        # Rounding an item's share down to k-ths of k + 1 parts keeps every full sequence within one.
        sizes, bound = np.array(self.lengths, dtype=np.int64), -(-sum(self.lengths) // self.capacity)
        for k in range(1, 21):
            parts, rest = np.divmod((k + 1) * sizes, self.capacity)
            total = int(np.where(rest == 0, k * sizes, parts * self.capacity).sum())
            bound = max(bound, -(-total // (k * self.capacity)))
        return bound

    def improve(self) -> None:
        """Drain the emptiest sequences into fuller ones until no exchange helps or the fewest are reached."""
        fewest, count = self.fewest(), sum(map(bool, self.items))
        # Everything a sequence can give back: each of its items, or nothing.
        self._taken = np.array(self.lengths + [0] * len(self.items), dtype=np.int64)
        self._home = np.zeros(len(self._taken), dtype=np.int64)
        self._home[len(self.lengths):] = np.arange(len(self.items))
        for at, items in enumerate(self.items):
            self._home[items] = at
        self._fills = np.array(self.fill, dtype=np.int64)
        changed = True
        while changed:
            changed = False
            for source in sorted((b for b in range(len(self.items)) if self.items[b]), key=self.fill.__getitem__):
                if count <= fewest:
                    return
                while self.items[source] and self._exchange(source):
                    changed = True
                count -= not self.items[source]

    def _exchange(self, source: int) -> bool:
        """Make the change that leaves a fuller sequence fullest. Squared fill grows each time, so the search ends."""
        by_size: dict[int, list[int]] = {}
        for item in self.items[source]:
            by_size.setdefault(self.lengths[item], []).append(item)
        # Items of equal length are interchangeable, so few pairs stand for all.
        given = {a + b: (by_size[a][0], by_size[b][-1]) for a, b in combinations_with_replacement(by_size, 2)
                 if a != b or len(by_size[a]) > 1}
        given |= {size: (items[0],) for size, items in by_size.items()}
        largest = np.zeros(self.capacity + 1, dtype=np.int64)  # the largest given size up to each limit
        sizes = [size for size in given if size <= self.capacity]
        largest[sizes] = sizes
        largest = np.maximum.accumulate(largest)
        fills = self._fills[self._home]
        gains = largest[self._taken + self.capacity - fills] - self._taken
        gains[(fills < self.fill[source]) | (self._home == source)] = 0
        best = int(np.where(gains > 0, fills + gains, 0).argmax())
        gain, target = int(gains[best]), int(self._home[best])
        if gain <= 0:
            return False
        out = given[gain + int(self._taken[best])]
        back = (best,) if best < len(self.lengths) else ()
        for bin_, drop, add, more in ((source, out, back, -gain), (target, back, out, gain)):
            self.items[bin_] = [i for i in self.items[bin_] if i not in drop] + list(add)
            self._home[list(add)] = bin_
            self.fill[bin_] += more
            self._fills[bin_] += more
        return True


def place(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and offset of each item, for items of 1 to ``capacity`` tokens."""
    bins = _Bins(lengths, capacity)
    bins.best_fit()
    bins.improve()
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for number, items in enumerate(b for b in bins.items if b):
        sequence[items] = number
        offset[items] = np.cumsum([0, *(bins.lengths[i] for i in items[:-1])])
    return sequence, offset


def pack_sequences(pieces: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to rows that have a ``length`` of 1 to ``capacity`` tokens.

    Rows are dealt by a hash of all their columns to ``groups`` groups that are
    packed apart; about one group for :data:`GROUP_ITEMS` documents is right.
    Equal rows meet in one group and each gets a place of its own. Keep the rows
    small: token ids stay out of the packing.
    """
    columns = pieces.columns
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset")).schema

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        group = int(key[0])
        rows = rows.drop(columns="_group").sort_values(columns, ignore_index=True)
        sequence, offset = place(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=(group << 32) + sequence, offset=offset)

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(max(1, groups))))
    return dealt.groupBy("_group").applyInPandas(pack, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to stored pieces, as many groups of them as :data:`GROUP_ITEMS` asks for.

    A piece that fills a sequence has it for itself and takes no part in the search.
    Those sequences have negative numbers.
    """
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    others = pieces.where(F.col("length") < capacity)
    return full.union(pack_sequences(others, others.count() // GROUP_ITEMS + 1, capacity))
