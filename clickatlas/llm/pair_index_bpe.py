"""Byte-pair encoding and decoding of whole texts, by an index of pair positions.

All new words of a block of texts are laid out in one array of symbols. An index
maps every mergeable pair to all positions where it occurs. The merges that
occur are applied in ascending rank, each to all of its positions at once, and
the pairs that appear around the merged symbols join the index. Encoded words
are kept for later texts, up to a stated number.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickatlas.llm.bpe_vocabulary import Vocabulary, load_vocabulary, split_pieces, split_words

# Pieces of text whose ids a task keeps; beyond it the store starts anew.
KEPT_PIECES = 150_000
# Characters of text that are encoded together, and tokens that are decoded together.
BLOCK_CHARS, BLOCK_TOKENS = 1_000_000, 250_000


class PairIndex:
    """Positions of every mergeable pair in an array of symbols, by merge rank."""

    def __init__(self, vocabulary: Vocabulary):
        keys = vocabulary.left << 32 | vocabulary.right
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self.vocabulary = vocabulary

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, or -1."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], -1)

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words given as one array of byte ids; ``starts`` holds each word's first position.

        Returns the remaining ids and their original positions.
        """
        n = len(symbols)
        ids = np.append(symbols, -1).astype(np.int32)  # position n stands for "no neighbour"
        kind = np.int32 if n < 1 << 31 else np.int64
        after, before = np.arange(1, n + 2, dtype=kind), np.arange(-1, n, dtype=kind)
        after[-1] = n
        after[starts[1:] - 1] = n
        after[n - 1] = n
        before[starts] = n
        before = np.append(before, kind(n))
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            ranks = self._ranks(ids[positions], ids[after[positions]])
            known = ranks >= 0
            ranks, positions = ranks[known], positions[known]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            ranks, positions = ranks[order], positions[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(positions[a:b])

        add(np.flatnonzero(after[:n] < n).astype(kind))
        left, right, merged = self.vocabulary.left, self.vocabulary.right, self.vocabulary.merged
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[(ids[at] == left[rank]) & (ids[after[at]] == right[rank])]
            if left[rank] == right[rank] and len(at) > 1:
                # In a run such as "aaa" every second position merges, from the left.
                at = np.sort(at)
                new_run = np.append(True, after[at[:-1]] != at[1:])
                run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            follow = after[gone]
            ids[at] = merged[rank]
            ids[gone] = -1
            after[at] = follow
            before[follow] = at
            before[n] = n
            lead = before[at]
            touched = np.concatenate([at[follow < n], lead[(lead < n) & (ids[lead] != merged[rank])]])
            add(touched)
        kept = np.flatnonzero(ids[:n] >= 0)
        return ids[kept], kept


class Grown:
    """A list of numbers that grows in place: its room doubles when it is full."""

    def __init__(self, kind: type):
        self._room, self._size = np.zeros(1024, dtype=kind), 0

    def extend(self, numbers: np.ndarray) -> None:
        end = self._size + len(numbers)
        if end > len(self._room):
            room = np.zeros(max(end, 2 * len(self._room)), dtype=self._room.dtype)
            room[:self._size] = self.numbers()
            self._room = room
        self._room[self._size:end] = numbers
        self._size = end

    def numbers(self) -> np.ndarray:
        return self._room[:self._size]


class TextEncoder:
    """Encodes texts piece by piece and keeps the ids of the pieces it has seen."""

    def __init__(self, vocabulary: Vocabulary, split: Callable[[str], list[str]] = split_words):
        self.vocabulary = vocabulary
        self._index = PairIndex(vocabulary)
        self._split = split
        self._reset()

    def _reset(self) -> None:
        # Per piece where its ids begin and how many they are. Strings of added tokens are pieces of one id.
        self._known = {content: at for at, content in enumerate(self.vocabulary.added)}
        self._ids, self._begins, self._lengths = Grown(np.int32), Grown(np.int64), Grown(np.int32)
        self._keep(np.array(list(self.vocabulary.added.values()), dtype=np.int32), np.ones(len(self._known), dtype=np.int64))

    def _keep(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._begins.extend(len(self._ids.numbers()) + np.cumsum(lengths) - lengths)
        self._lengths.extend(lengths)
        self._ids.extend(ids)

    def _encode_new(self, pieces: list[str]) -> None:
        words = [[w.encode() for w in self._split(p)] for p in pieces]
        flat = [w for ws in words for w in ws]
        data = np.frombuffer(b"".join(flat), dtype=np.uint8)
        ids, lengths = np.zeros(0, dtype=np.int32), np.zeros(len(pieces), dtype=np.int64)
        if len(data):
            starts = np.cumsum([0, *map(len, flat[:-1])])
            ids, positions = self._index.merge(self.vocabulary.byte_ids[data], starts)
            ends = np.cumsum([sum(map(len, ws)) for ws in words])
            lengths = np.diff(np.searchsorted(positions, ends), prepend=0)
        self._keep(ids, lengths)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and each text's number of ids."""
        if len(self._known) > KEPT_PIECES:
            self._reset()
        known, new, rows = self._known, [], []
        added = self.vocabulary.added_pattern
        for text in texts:
            parts = added.split(text) if added and any(a in text for a in self.vocabulary.added) else [text]
            row = []
            for part in parts:
                for piece in [part] if part in self.vocabulary.added else split_pieces(part):
                    at = known.get(piece)
                    if at is None:
                        at = known[piece] = len(known)
                        new.append(piece)
                    row.append(at)
            rows.append(np.array(row, dtype=np.int32))
        if new:
            self._encode_new(new)
        begins, lengths = self._begins.numbers(), self._lengths.numbers()
        counts = np.array([lengths[row].sum() for row in rows], dtype=np.int64)
        pieces = np.concatenate(rows)
        return self._ids.numbers()[spans(begins[pieces], lengths[pieces])], counts


def spans(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of consecutive spans, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(load_vocabulary(path))


def blocks_of(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut consecutive items into blocks of about ``limit`` in total size."""
    begin, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield begin, i
            begin, total = i, 0
        total += size
    if begin < len(sizes):
        yield begin, len(sizes)


def encode_texts(text: Column, vocabulary_file: str) -> Column:
    """The token ids of each text, as the ``tokenizers`` library gives them without special tokens.

    A null text has no ids. Strings of added tokens inside a text become those
    tokens, as is the library's default.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary_file)
        for batch in batches:
            sizes = [v or 0 for v in pa.compute.utf8_length(batch).to_pylist()]
            parts = []
            for begin, end in blocks_of(sizes, BLOCK_CHARS):
                ids, counts = encoder.encode([t or "" for t in batch[begin:end].to_pylist()])
                offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
                parts.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(text)


@functools.lru_cache(maxsize=2)
def _token_table(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all tokens in one array, with each id's begin and length."""
    tokens = load_vocabulary(path).token_bytes
    ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    lengths = np.array([len(t) for t in ordered], dtype=np.int64)
    return np.frombuffer(b"".join(ordered), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths


def decode_ids(ids: Column, vocabulary_file: str) -> Column:
    """The text of each list of ids, special tokens included; ids outside the vocabulary add nothing.

    Bytes that are not UTF-8 become replacement characters. Null gives an empty text.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        data, begins, lengths = _token_table(vocabulary_file)
        for batch in batches:
            counts = [v or 0 for v in pa.compute.list_value_length(batch).to_pylist()]
            texts: list[str] = []
            for begin, end in blocks_of(counts, BLOCK_TOKENS):
                flat = batch[begin:end].flatten().to_numpy(zero_copy_only=False)
                known = (flat >= 0) & (flat < len(lengths))
                flat = np.where(known, flat, 0)
                sizes = np.where(known, lengths[flat], 0)
                joined = data[spans(begins[flat], sizes)].tobytes()
                ends = np.append(0, np.cumsum(sizes))[np.cumsum([0, *counts[begin:end]])].tolist()
                texts += [joined[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
            yield pa.array(texts, pa.string())

    return decode(ids)
