"""Byte-pair vocabularies in the ``tokenizers`` JSON format, and the word split they use."""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import regex

# The split rule of byte-level vocabularies: contractions, then runs of letters, digits or other
# signs, each with at most one space before it, then white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORDS = regex.compile(WORD_PATTERN)
# A space with white space on both sides: only there does a cut before each space miss the rule.
_INNER_SPACE = re.compile(r"\s \s")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    symbols = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [symbols[b] for b in range(256)]


class Vocabulary:
    """Merges, single-byte ids, token bytes and added tokens of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.left = np.array([ids[a] for a, _ in merges], dtype=np.int64)
        self.right = np.array([ids[b] for _, b in merges], dtype=np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int32)
        symbols = byte_symbols()
        self.byte_ids = np.array([ids[s] for s in symbols], dtype=np.int32)
        self.added: dict[str, int] = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.token_bytes: dict[int, bytes] = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()
                                              if all(c in byte_of for c in token)}
        self.token_bytes |= {i: content.encode() for content, i in self.added.items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None


@functools.lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary, read once per Python process."""
    return Vocabulary(path)


def split_pieces(text: str) -> list[str]:
    """Cut a text before its spaces, so that each piece splits into words on its own.

    No word holds a sign followed by white space, and a single space belongs to
    the word after it. Texts with a space inside a run of white space are split
    into words at once.
    """
    if "\0" in text or _INNER_SPACE.search(text):
        return _WORDS.findall(text)
    return text.replace(" ", "\0 ").split("\0")


def split_words(piece: str) -> list[str]:
    """The words of a piece, by the vocabulary's split rule."""
    return _WORDS.findall(piece)
