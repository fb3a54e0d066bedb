"""The main text of web pages, found by a recurrent network over each page's blocks.

A page is a sequence of leaf blocks. Each block is read as a vector of the elements around
it and a vector of its hashed words, and a bidirectional LSTM labels every block knowing all
others before and after it. The network is small and written in numpy. It is trained when
first needed, on ``TRAINING_PAGES`` pages made by ``training_page``, whose labels are known
because the page is put together from labelled pieces.

A null page has no text. Repeated rows get the same text.
"""

from __future__ import annotations

import random
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.llm.common import ready
from topuplens.llm.html_blocks import Block, leaf_blocks

PATH_SLOTS, WORD_SLOTS, HIDDEN = 256, 32, 16
TRAINING_PAGES, EPOCHS, BATCH = 1500, 10, 50
SEED = 7

# Names that pages give to the parts around and within an article.
MAIN_PARTS = ["<article>", "<main>", "<main><article>", '<div class="content">', '<div id="content">', '<div class="post">', '<div class="entry-content">', '<div class="article-body">', '<section class="story">']
OTHER_PARTS = {
    "menu": ["<nav>", '<div class="menu">', '<ul class="nav">', '<div class="navbar">', '<div class="breadcrumbs">'],
    "header": ["<header>", '<div class="header">', '<div id="masthead">'],
    "footer": ["<footer>", '<div class="footer">', '<div id="footer">', '<div class="copyright">'],
    "sidebar": ["<aside>", '<div class="sidebar">', '<div id="sidebar">', '<div class="related">', '<div class="widget">'],
    "notice": ['<div class="notice">', '<div class="cookie-notice">', '<div class="alert">', '<div id="cookie-banner">', '<div class="newsletter">', '<div class="share">', '<p class="notice">'],
    "advert": ['<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">', '<div class="sponsored">', '<div class="promo">', '<aside class="ad">'],
    "form": ["<form>", '<form class="search">', '<form id="subscribe">'],
    "comments": ['<section class="comments">', '<div id="comments">', '<div class="comment">', '<ol class="commentlist">', '<ul class="comment-list">', '<div class="responses">'],
}


def training_page(rng: random.Random) -> list[tuple[Block, int]]:
    """The blocks of a made-up page with 1 for those of its article and 0 for all others."""

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("aeionrstlhdm", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high)))

    def part(kind: str, mark: str) -> str:
        start = rng.choice(OTHER_PARTS[kind])
        tag = start[1:].split()[0].rstrip(">")
        if kind == "menu" or tag in ("ul", "ol"):
            inner = "".join(f"<li><a>{mark}{words(1, 4)}</a></li>" for _ in range(rng.randint(1, 8)))
            inner = inner if tag in ("ul", "ol") else f"<ul>{inner}</ul>"
        elif kind == "form":
            inner = f"<label>{mark}{words(1, 3)}</label><input><button>{mark}{words(1, 2)}</button>"
        elif kind == "header" and rng.random() < 0.5:
            inner = f"<h1>{mark}{words(1, 5)}</h1><p>{mark}{words(2, 9)}</p>"
        elif tag == "p" or rng.random() < 0.5:
            inner = mark + words(1, 25)
        else:
            inner = "".join(f"<p>{mark}{words(2, 40)}</p>" for _ in range(rng.randint(1, 4)))
        return f"{start}{inner}</{tag}>"

    out, body = "\x02", "\x03"  # mark the texts of either kind
    article = []
    if rng.random() < 0.8:
        article.append(f"<h1>{body}{words(1, 12)}</h1>")
    for _ in range(rng.choice([1, 2, 4, 8, 16, 30])):
        kind = rng.random()
        text = body + words(1, rng.choice([3, 20, 80]))
        if kind < 0.6:
            article.append(f"<p>{text}</p>")
        elif kind < 0.75:
            article.append(f"<p><b>{text}<br>")
        elif kind < 0.85:
            article.append(f"<{(h := rng.choice(['h2', 'h3', 'blockquote', 'pre', 'div']))}>{text}</{h}>")
        elif kind < 0.92:
            article.append("<ul>" + "".join(f"<li>{body}{words(1, 15)}</li>" for _ in range(rng.randint(1, 5))) + "</ul>")
        else:
            article.append(part(rng.choice(["notice", "advert", "form", "sidebar"]), out))
    if rng.random() < 0.15:
        article.append(part("comments", out))
    start = rng.choice(MAIN_PARTS)
    ends = "".join(f"</{t.split()[0].strip('<>')}>" for t in reversed(start.split("><")))
    before = [part(k, out) for k in ("header", "menu", "notice", "advert", "sidebar", "form") if rng.random() < 0.4]
    after = [part(k, out) for k in ("comments", "sidebar", "advert", "notice", "form", "menu", "footer") if rng.random() < 0.4]
    rng.shuffle(before)
    wrap = rng.choice([("", ""), ('<div class="page">', "</div>"), ('<div id="wrapper">', "</div>")])
    page = f"<html><head><title>{out}{words(1, 9)}</title></head><body>{wrap[0]}{''.join(before)}{start}{''.join(article)}{ends}{''.join(after)}{wrap[1]}</body></html>"
    return [(Block(b.path, b.text.translate({2: None, 3: None})), int(body in b.text)) for b in leaf_blocks(page)]


def _slot(name: str, slots: int) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % slots


def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Which elements and names a block stands in, and which element is the nearest."""
    v = np.zeros(PATH_SLOTS, dtype=np.float32)
    v[[_slot(n, PATH_SLOTS) for n in path]] = 1.0
    tags = [n for n in path if n[0] != "."]
    if tags:
        v[_slot(f"in {tags[-1]}", PATH_SLOTS)] = 1.0
    return v


def word_vector(text: str) -> np.ndarray:
    """Shares of the hashed words, and the logarithm of their number."""
    words = text.split()
    v = np.bincount([_slot(w, WORD_SLOTS) for w in words], minlength=WORD_SLOTS + 1).astype(np.float32)
    v /= max(len(words), 1)
    v[-1] = np.log1p(len(words)) / 5
    return v


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, rng: np.random.Generator):
        wide = PATH_SLOTS + WORD_SLOTS + 1
        self.p = {
            name: (rng.standard_normal(shape) * scale).astype(np.float32)
            for name, shape, scale in (
                ("xf", (wide, 4 * HIDDEN), 0.1), ("hf", (HIDDEN, 4 * HIDDEN), 0.2), ("bf", (4 * HIDDEN,), 0.0),
                ("xb", (wide, 4 * HIDDEN), 0.1), ("hb", (HIDDEN, 4 * HIDDEN), 0.2), ("bb", (4 * HIDDEN,), 0.0),
                ("o", (2 * HIDDEN,), 0.2), ("c", (1,), 0.0),
            )
        }
        for b in ("bf", "bb"):
            self.p[b][HIDDEN : 2 * HIDDEN] = 1.0  # remember at first
        self._paths: dict[tuple[str, ...], np.ndarray] = {}

    def _steps(self, gates: np.ndarray, live: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Run one direction over (steps, pages, gates); pages without a block at a step stand still at zero."""
        steps, pages, _ = gates.shape
        h, c = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
        out = np.zeros((steps, pages, HIDDEN), np.float32)
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            z = gates[t] + h @ self.p["h" + way]
            s = _sigmoid(z[:, : 3 * HIDDEN])
            i, f, o, g = s[:, :HIDDEN], s[:, HIDDEN : 2 * HIDDEN], s[:, 2 * HIDDEN :], np.tanh(z[:, 3 * HIDDEN :])
            last = (h, c)
            c = (f * c + i * g) * live[t][:, None]
            h = o * np.tanh(c)
            out[t] = h
            if keep is not None:
                keep.append((t, i, f, o, g, c, *last))
        return out

    def scores(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, how likely each block belongs to the main text."""
        result: list[np.ndarray] = [np.zeros(0, np.float32)] * len(pages)
        order = sorted((k for k in range(len(pages)) if pages[k]), key=lambda k: len(pages[k]))
        at = 0
        while at < len(order):
            # Pages of like length go together; few long ones at once bound the memory.
            many = max(1, min(256, 200_000 // len(pages[order[min(at + 255, len(order) - 1)]])))
            chosen = order[at : at + many]
            at += many
            steps = len(pages[chosen[-1]])
            gates = np.zeros((2, steps, len(chosen), 4 * HIDDEN), np.float32)
            live = np.zeros((steps, len(chosen)), np.float32)
            for j, k in enumerate(chosen):
                words = np.array([word_vector(b.text) for b in pages[k]])
                paths = np.array([self._path(b.path) for b in pages[k]])
                for d, way in enumerate("fb"):
                    gates[d, : len(words), j] = paths[:, d] + words @ self.p["x" + way][PATH_SLOTS:]
                live[: len(words), j] = 1
            both = np.concatenate([self._steps(gates[0], live, "f"), self._steps(gates[1], live, "b")], axis=2)
            found = _sigmoid(both @ self.p["o"] + self.p["c"])
            for j, k in enumerate(chosen):
                result[k] = found[: len(pages[k]), j]
        return result

    def _path(self, path: tuple[str, ...]) -> np.ndarray:
        """A path's share of the gates; pages use few different paths."""
        if path not in self._paths:
            if len(self._paths) > 50_000:
                self._paths.clear()
            v = path_vector(path)
            self._paths[path] = np.array([v @ self.p["x" + w][:PATH_SLOTS] + self.p["b" + w] for w in "fb"])
        return self._paths[path]

    def gradients(self, x: np.ndarray, live: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy for (steps, pages, inputs), by going back through time."""
        p, grads = self.p, {}
        kept = {"f": [], "b": []}
        both = np.concatenate([self._steps(x @ p["x" + w] + p["b" + w], live, w, kept[w]) for w in "fb"], axis=2)
        error = (_sigmoid(both @ p["o"] + p["c"]) - y) * live / live.sum()
        grads["o"], grads["c"] = np.tensordot(error, both, 2), error.sum(keepdims=True).reshape(1)
        for d, w in enumerate("fb"):
            up = error[:, :, None] * p["o"][d * HIDDEN : (d + 1) * HIDDEN]
            dz_all = np.zeros((*live.shape, 4 * HIDDEN), np.float32)
            dh = dc = np.zeros((live.shape[1], HIDDEN), np.float32)
            grads["h" + w] = np.zeros_like(p["h" + w])
            for t, i, f, o, g, c, h0, c0 in reversed(kept[w]):
                dh = dh + up[t]
                tanh = np.tanh(c)
                dc = (dc + dh * o * (1 - tanh**2)) * live[t][:, None]
                dz = np.concatenate([dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                dz_all[t] = dz
                grads["h" + w] += h0.T @ dz
                dh, dc = dz @ p["h" + w].T, dc * f
            grads["x" + w], grads["b" + w] = np.tensordot(x, dz_all, ([0, 1], [0, 1])), dz_all.sum((0, 1))
        return grads


@lru_cache(maxsize=1)
def trained_labeller(pages: int = TRAINING_PAGES, epochs: int = EPOCHS, seed: int = SEED) -> BlockLabeller:
    """A labeller fitted to ``pages`` made-up pages; the same seed gives the same labeller."""
    rng, order = random.Random(seed), np.random.default_rng(seed)
    examples = sorted((training_page(rng) for _ in range(pages)), key=len)
    model = BlockLabeller(order)
    batches = []
    for k in range(0, pages, BATCH):
        group = examples[k : k + BATCH]
        x = np.zeros((len(group[-1]), len(group), PATH_SLOTS + WORD_SLOTS + 1), np.float32)
        live, y = np.zeros(x.shape[:2], np.float32), np.zeros(x.shape[:2], np.float32)
        for j, page in enumerate(group):
            for t, (b, label) in enumerate(page):
                x[t, j] = np.append(path_vector(b.path), word_vector(b.text))
                live[t, j], y[t, j] = 1, label
        batches.append((x, live, y))
    mean, square, step = {n: 0.0 for n in model.p}, {n: 0.0 for n in model.p}, 0
    for _ in range(epochs):
        for k in order.permutation(len(batches)):
            step += 1
            for n, g in model.gradients(*batches[k]).items():
                mean[n] = 0.9 * mean[n] + 0.1 * g
                square[n] = 0.99 * square[n] + 0.01 * g * g
                model.p[n] -= 0.02 * (mean[n] / (1 - 0.9**step)) / (np.sqrt(square[n] / (1 - 0.99**step)) + 1e-6)
    return model


def labelled_blocks(html: Column, model: BlockLabeller) -> Column:
    """Each page's blocks in order: text, path, and ``main``, the chance that it is main text."""

    @F.pandas_udf("array<struct<text:string,path:string,main:double>>")
    def label(pages: pd.Series) -> pd.Series:
        blocks = [leaf_blocks(p) for p in pages]
        return pd.Series(
            [[{"text": b.text, "path": " ".join(b.path), "main": float(s)} for b, s in zip(page, found)] for page, found in zip(blocks, model.scores(blocks))]
        )

    return label(F.coalesce(html.cast("string"), F.lit("")))


def extract_pages(pages: DataFrame, least: float = 0.5) -> DataFrame:
    """page_id, url, text and n_chars of each row of ``pages`` (page_id, url, html).

    Blocks whose chance of being main text passes ``least`` are joined by line breaks.
    """
    ready(pages.sparkSession)
    blocks = pages.select("page_id", "url", labelled_blocks(F.col("html"), trained_labeller()).alias("blocks"))
    chosen = F.filter("blocks", lambda b: b["main"] > least)
    return blocks.select("page_id", "url", F.array_join(F.transform(chosen, lambda b: b["text"]), "\n").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )
