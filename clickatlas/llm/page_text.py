"""The main text of web pages: a recurrent network labels every block of a page.

A bidirectional LSTM in numpy reads the blocks of a page in order. Each block is a
vector of its hashed tag path, its hashed words, its length and its share of links.
What comes before and after a block thus helps to tell an article from menus,
notices, adverts, forms, comments and footers. The network is trained on pages
that a seeded generator lays out in many usual ways.
"""

from __future__ import annotations

import functools
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickatlas.llm.page_blocks import Block, leaf_blocks

PATH_BUCKETS, WORD_BUCKETS, HIDDEN = 96, 64, 12
INPUTS = PATH_BUCKETS + WORD_BUCKETS + 3
TRAINING_PAGES, EPOCHS, BATCH_PAGES, LEARNING_RATE = 600, 8, 24, 0.02
# Pages that are labelled together, and blocks held at once.
LABEL_PAGES, LABEL_BLOCKS = 256, 60_000

# Ways to mark up each part of a training page, and words that such parts often have.
CONTENT = ["article", "main", "article class=post", "div class=post-content", "div id=content", "div class='entry content'",
           "section class=story", "div class='article body'", "div class=text"]
PARTS = {
    "menu": (["nav", "div class=menu", "div id=navigation", "div class='nav bar'"], "home about contact news login search"),
    "header": (["header", "div class=header", "div id='site header'"], "welcome home site search subscribe"),
    "footer": (["footer", "div class=footer", "div id=footer"], "© copyright rights reserved privacy terms imprint ·"),
    "sidebar": (["aside", "div class=sidebar", "div class=widget", "div class=related"], "popular related recent tags archive more"),
    "notice": (["div class='cookie notice'", "div class=banner role=alert", "div class=notice"], "cookies accept consent we use notice"),
    "advert": (["div class=ad", "div class=ads", "div class=advert", "aside class=sponsored", "div class=promo"], "advertisement sponsored buy offer"),
    "form": (["form", "form class=newsletter", "form id=login"], "email password submit subscribe send name"),
    "comments": (["section class=comments", "div id=comments", "div class='comment list'"], "reply comment says ago reader great"),
}


def _features(block: Block, path_vectors: dict[tuple[str, ...], np.ndarray]) -> np.ndarray:
    path = path_vectors.get(block.path)
    if path is None:
        path = np.zeros(PATH_BUCKETS, dtype=np.float32)
        for word in {w for label in block.path for w in label.split()}:
            path[zlib.crc32(word.encode()) % PATH_BUCKETS] = 1
        if len(path_vectors) < 10_000:
            path_vectors[block.path] = path
    words = block.text.lower().split()
    counts = np.bincount([zlib.crc32(w.encode()) % WORD_BUCKETS for w in words], minlength=WORD_BUCKETS)
    return np.concatenate([path, counts / len(words), [np.log1p(len(words)) / 4, block.linked, 1]]).astype(np.float32)


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as one array (block, page, input), and the lengths."""
    lengths = np.array([len(p) for p in pages])
    out = np.zeros((lengths.max(), len(pages), pages[0].shape[1]), dtype=np.float32)
    for i, page in enumerate(pages):
        out[:len(page), i] = page
    return out, lengths


def _backwards(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each page's blocks in reverse order, with the padding still behind."""
    at = np.arange(len(x))[:, None]
    return np.take_along_axis(x, np.where(at < lengths, lengths - 1 - at, at)[:, :, None], axis=0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Lstm:
    """One direction: gates in the order input, forget, output, candidate."""

    def __init__(self, rng: np.random.Generator):
        self.inputs = rng.normal(0, 0.15, (INPUTS, 4 * HIDDEN)).astype(np.float32)
        self.recurrent = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)

    def forward(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        driven = (x.reshape(-1, INPUTS) @ self.inputs).reshape(len(x), x.shape[1], -1)
        hidden = cell = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
        out, steps = np.empty((len(x), x.shape[1], HIDDEN), dtype=np.float32), []
        for t in range(len(x)):
            gates = driven[t] + hidden @ self.recurrent
            opened = _sigmoid(gates[:, :3 * HIDDEN])
            i, f, o = opened[:, :HIDDEN], opened[:, HIDDEN:2 * HIDDEN], opened[:, 2 * HIDDEN:]
            new = np.tanh(gates[:, 3 * HIDDEN:])
            before, cell = cell, f * cell + i * new
            shown = np.tanh(cell)
            if keep:
                steps.append((hidden, before, i, f, o, new, shown))
            hidden = out[t] = o * shown
        return out, steps

    def backward(self, x: np.ndarray, steps: list, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weight matrices for the error at every output."""
        gates = np.empty((len(x), x.shape[1], 4 * HIDDEN), dtype=np.float32)
        recurrent = np.zeros_like(self.recurrent)
        d_hidden = d_cell = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
        for t in reversed(range(len(x))):
            hidden, before, i, f, o, new, shown = steps[t]
            d_hidden = d_hidden + error[t]
            d_cell = d_cell + d_hidden * o * (1 - shown ** 2)
            gates[t] = np.concatenate([d_cell * new * i * (1 - i), d_cell * before * f * (1 - f),
                                       d_hidden * shown * o * (1 - o), d_cell * i * (1 - new ** 2)], axis=1)
            recurrent += hidden.T @ gates[t]
            d_hidden, d_cell = gates[t] @ self.recurrent.T, d_cell * f
        return x.reshape(-1, INPUTS).T @ gates.reshape(-1, 4 * HIDDEN), recurrent


class BlockLabeller:
    """Two LSTMs in opposite directions and a logistic output per block."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Lstm(rng), Lstm(rng)
        self.output = rng.normal(0, 0.2, 2 * HIDDEN + 1).astype(np.float32)

    def scores(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The log odds of each block to be main text."""
        x, lengths = _padded(pages)
        ahead, back = self.ahead.forward(x)[0], _backwards(self.back.forward(_backwards(x, lengths))[0], lengths)
        odds = ahead @ self.output[:HIDDEN] + back @ self.output[HIDDEN:-1] + self.output[-1]
        return [odds[:n, i] for i, n in enumerate(lengths)]

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> None:
        """Fit by Adam on the logistic loss."""
        weights = [self.ahead.inputs, self.ahead.recurrent, self.back.inputs, self.back.recurrent, self.output]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        order, rng, step = np.argsort([len(p) for p in pages], kind="stable"), np.random.default_rng(2), 0
        batches = [order[i:i + BATCH_PAGES] for i in range(0, len(order), BATCH_PAGES)]
        for _ in range(EPOCHS):
            for b in rng.permutation(len(batches)):
                x, lengths = _padded([pages[i] for i in batches[b]])
                truth = _padded([labels[i][:, None] for i in batches[b]])[0][:, :, 0]
                reverse = _backwards(x, lengths)
                ahead, ahead_steps = self.ahead.forward(x, keep=True)
                back, back_steps = self.back.forward(reverse, keep=True)
                both = np.concatenate([ahead, _backwards(back, lengths)], axis=2)
                real = np.arange(len(x))[:, None] < lengths
                error = (_sigmoid(both @ self.output[:-1] + self.output[-1]) - truth) * real / real.sum()
                spread = error[:, :, None] * self.output[:-1]
                gradients = [*self.ahead.backward(x, ahead_steps, spread[:, :, :HIDDEN]),
                             *self.back.backward(reverse, back_steps, _backwards(spread[:, :, HIDDEN:], lengths)),
                             np.append(np.tensordot(error, both, 2), error.sum())]
                step += 1
                for w, g, m, s in zip(weights, gradients, means, squares):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g ** 2 - s)
                    w -= LEARNING_RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)


def training_page(rng: random.Random) -> tuple[str, set[str]]:
    """A made-up page and the texts of its main blocks."""
    main: set[str] = set()

    def words(n: int, usual: str = "") -> str:
        made = ["".join(rng.choice("aeioudlnrstmkgp") for _ in range(rng.randint(2, 9))) for _ in range(n)]
        return " ".join(rng.choice(usual.split()) if usual and rng.random() < 0.4 else w for w in made).capitalize()

    def element(markup: str, inner: str) -> str:
        return f"<{markup}>{inner}</{markup.split()[0]}>"

    def part(kind: str) -> str:
        markups, usual = PARTS[kind]
        if kind == "menu" or kind in ("sidebar", "footer", "header") and rng.random() < 0.5:
            items = [element("a href=/x", words(rng.randint(1, 3), usual)) for _ in range(rng.randint(2, 8))]
            inner = element("ul", "".join(element("li", i) for i in items)) if rng.random() < 0.8 else " ".join(items)
        elif kind == "form":
            inner = "".join(element(rng.choice(["label", "button", "p"]), words(rng.randint(1, 5), usual)) for _ in range(3))
        else:
            texts = [words(rng.randint(2, 40), usual) for _ in range(rng.randint(1, 4))]
            inner = texts[0] if len(texts) == 1 else "".join(element("p", t) for t in texts)
        return element(rng.choice(markups), inner)

    def text(markup: str, n: int) -> str:
        made = words(n)
        main.add(made)
        return element(markup, made)

    body = [text("h1", rng.randint(1, 12))] if rng.random() < 0.9 else []
    for _ in range(rng.choice([0, 1, 3, 6, 12, 30])):
        body.append(text(rng.choices(["p", "h2", "li", "blockquote", "div"], [12, 1, 1, 1, 1])[0], rng.randint(1, 80)))
        if rng.random() < 0.04:
            body.append(part(rng.choice(["advert", "form", "sidebar"])))
    before = [part(k) for k in ("header", "menu", "notice", "advert", "sidebar") if rng.random() < 0.5]
    after = [part(k) for k in ("comments", "form", "advert", "sidebar", "notice") if rng.random() < 0.35]
    if rng.random() < 0.8:
        after.append(part("footer"))
    content = element(rng.choice(CONTENT), "".join(body))
    title = element("title", words(5))
    return f"<html><head>{title}</head><body>{''.join(before)}{content}{''.join(after)}</body></html>", main


@functools.lru_cache(maxsize=1)
def trained_labeller() -> BlockLabeller:
    """The network, trained once per process in a few seconds."""
    rng, pages, labels = random.Random(3), [], []
    vectors: dict = {}
    for _ in range(TRAINING_PAGES):
        page, main = training_page(rng)
        blocks = leaf_blocks(page)
        pages.append(np.stack([_features(b, vectors) for b in blocks]))
        labels.append(np.array([b.text in main and "title" not in b.path for b in blocks], dtype=np.float32))
    labeller = BlockLabeller()
    labeller.train(pages, labels)
    return labeller


def main_texts(pages: list[str | None], labeller: BlockLabeller) -> list[str]:
    """The main text of each page: its main blocks in page order, joined by spaces."""
    vectors: dict = {}
    texts = [""] * len(pages)
    blocks = {i: found for i, page in enumerate(pages) if (found := leaf_blocks(page or ""))}
    waiting = sorted(blocks, key=lambda i: len(blocks[i]))
    while waiting:
        # The longest pages first; as many as fit with their padding.
        n = max(1, LABEL_BLOCKS // len(blocks[waiting[-1]]))
        group, waiting = waiting[-n:], waiting[:-n]
        scores = labeller.scores([np.stack([_features(b, vectors) for b in blocks[i]]) for i in group])
        for i, odds in zip(group, scores):
            texts[i] = " ".join(b.text for b, o in zip(blocks[i], odds) if o > 0)
    return texts


def extract_text(page: Column) -> Column:
    """The main text of HTML pages; empty for null, for an empty page, and if no block is main text."""
    labeller = trained_labeller()

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts: list[str] = []
            for begin in range(0, len(batch), LABEL_PAGES):
                texts += main_texts(batch[begin:begin + LABEL_PAGES].to_pylist(), labeller)
            yield pa.array(texts, pa.string())

    return extract(page)
