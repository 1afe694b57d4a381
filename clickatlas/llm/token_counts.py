"""Token counts of whole texts from a compiled finite-state transducer, without making tokens.

Byte-pair encoding can be read from left to right: the last token of a prefix
depends on which token may follow which, and on the last tokens of the few
earlier prefixes where a longer token could still begin. Those facts form a
state. Each transition on a byte carries the number of tokens that it adds,
which may be zero or less when a longer token replaces shorter ones. Transitions
are compiled when a text first needs them and kept.

A long text is read in chunks of fixed size. What a chunk does to the state is
kept as a map: the text before its first certain word start, the count from
there, and the text after the last one. Maps compose associatively, so a scan
over neighbouring pairs joins them in any grouping.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickatlas.llm.bpe_vocabulary import Vocabulary, load_vocabulary, split_pieces, split_words

# Characters in a chunk of text.
CHUNK_CHARS = 65_536
# Pieces of text, and compiled transitions, that a task keeps; beyond it each store starts anew.
KEPT_PIECES, KEPT_STEPS = 250_000, 600_000
# Transitions hold the next state and the added tokens in one number, the tokens as a byte above this.
_NO_TOKENS = 128

# White space after another sign always starts a word, whatever stands before or after.
_WORD_START = re.compile(r"(?<=[^\s\x1c-\x1f])(?=[ \n\t\r])")


class Transducer:
    """The lazily compiled transducer of one vocabulary, over the bytes of single words."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = {(a, b): (r, m) for r, (a, b, m) in enumerate(zip(
            vocabulary.left.tolist(), vocabulary.right.tolist(), vocabulary.merged.tolist()))}
        self._byte_ids = vocabulary.byte_ids.tolist()
        self._bytes = {i: vocabulary.token_bytes[i] for i in
                       {*self._byte_ids, *vocabulary.merged.tolist()}}
        # A prefix tree of all tokens: children by node and byte, and the token that ends at a node.
        self._child: dict[int, int] = {}
        self._token = [-1]
        self._inner = [True]
        for token, data in self._bytes.items():
            node = 0
            for byte in data:
                self._inner[node] = True
                step = node << 8 | byte
                if step not in self._child:
                    self._child[step] = len(self._token)
                    self._token.append(-1)
                    self._inner.append(False)
                node = self._child[step]
            self._token[node] = token
        self._reset()

    def _reset(self) -> None:
        start = ((0, -1, 0),)
        self._states = [start]
        self._numbers = {start: 0}
        self._steps: dict[int, int] = {}
        self._follows: dict[tuple[int, int], bool] = {}

    def _encode(self, data: bytes) -> list[int]:
        """Plain byte-pair encoding of a few bytes, used to compile transitions."""
        ids = [self._byte_ids[b] for b in data]
        while len(ids) > 1:
            found = [(*self._ranks[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self._ranks]
            if not found:
                break
            _, merged, at = min(found, key=lambda x: (x[0], x[2]))
            ids[at:at + 2] = [merged]
        return ids

    def _may_follow(self, last: int, token: int) -> bool:
        """Whether two tokens stay as they are when their bytes are encoded together."""
        pair = (last, token)
        if pair not in self._follows:
            data = (self._bytes[last] if last >= 0 else b"") + self._bytes[token]
            self._follows[pair] = self._encode(data) == ([last, token] if last >= 0 else [token])
        return self._follows[pair]

    def _compile(self, state: int, byte: int) -> int:
        """The next state and the tokens that a byte adds.

        A state lists the places where a token could begin: the tree node reached
        from there, the last token before it, and the tokens up to it, counted
        from the current place.
        """
        open_places, added = [], None
        for node, last, count in self._states[state]:
            child = self._child.get(node << 8 | byte)
            if child is None:
                continue
            token = self._token[child]
            if token >= 0 and added is None and self._may_follow(last, token):
                added = (token, count + 1)
            if self._inner[child]:
                open_places.append((child, last, count))
        token, count = added
        following = (*((n, last, c - count) for n, last, c in open_places), (0, token, 0))
        number = self._numbers.get(following)
        if number is None:
            number = self._numbers[following] = len(self._states)
            self._states.append(following)
        step = self._steps[state << 8 | byte] = number << 8 | count + _NO_TOKENS
        return step

    def count(self, word: bytes) -> int:
        """Tokens of one word."""
        if len(self._steps) > KEPT_STEPS:
            self._reset()
        state, total, steps = 0, 0, self._steps
        for byte in word:
            step = steps.get(state << 8 | byte) or self._compile(state, byte)
            state = step >> 8
            total += step & 255
        return total - _NO_TOKENS * len(word)


class ChunkMap(NamedTuple):
    """What a chunk does: with no certain word start, ``head`` is the whole chunk and ``tail`` is None."""

    head: str
    tokens: int
    tail: str | None


class PieceCounts(dict):
    """Tokens of the pieces of text seen so far, each counted once by the transducer."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._transducer = Transducer(vocabulary)

    def __missing__(self, piece: str) -> int:
        total = self[piece] = sum(self._transducer.count(w.encode()) for w in split_words(piece))
        return total

    def of(self, text: str) -> int:
        return sum(map(self.__getitem__, split_pieces(text)))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = _WORD_START.search(chunk)
        if not first:
            return ChunkMap(chunk, 0, None)
        last = first.start()
        for found in _WORD_START.finditer(chunk, max(last, len(chunk) - 1024)):
            last = found.start()
        return ChunkMap(chunk[:first.start()], self.of(chunk[first.start():last]), chunk[last:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks together. A cut between them may itself be a word start."""
        if a.tail is None and b.tail is None:
            return self.chunk_map(a.head + b.head)
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.tokens, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.tokens, a.tail + b.head)
        return ChunkMap(a.head, a.tokens + self.of(a.tail + b.head) + b.tokens, b.tail)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of a text of any length."""
        if len(self) > KEPT_PIECES:
            self.clear()
        if len(text) <= chunk_chars:
            return self.of(text)
        maps = [self.chunk_map(text[i:i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        whole = maps[0]
        return self.of(whole.head) + whole.tokens + self.of(whole.tail or "")


@functools.lru_cache(maxsize=2)
def _counts(path: str) -> PieceCounts:
    return PieceCounts(load_vocabulary(path))


def count_tokens(text: Column, vocabulary_file: str) -> Column:
    """Number of tokens of each text, equal to what the ``tokenizers`` library gives without special tokens.

    A null or empty text has none. The string of an added token counts as that one token.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts, vocabulary = _counts(vocabulary_file), load_vocabulary(vocabulary_file)

        def tokens(text: str) -> int:
            if any(a in text for a in vocabulary.added):
                parts = vocabulary.added_pattern.split(text)
                return sum(1 if p in vocabulary.added else counts.count(p) for p in parts)
            return counts.count(text)

        for batch in batches:
            yield pa.array([tokens(value.as_py() or "") for value in batch], pa.int64())

    return count(text)
