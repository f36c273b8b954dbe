"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of text blocks.  A bidirectional LSTM reads each block's
tag path and hashed words, with all blocks before and after it as context, and
tells whether it belongs to the article.  The network is small and trained on
made-up pages whose main text is known, so it needs no labelled data.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetops.llm.common import table
from fleetops.llm.page_blocks import PATH_SLOTS, WORD_SLOTS, Block, blocks, features, training_page

#: Units of the network in each direction, and pages and rounds of its training.
UNITS, TRAINING_PAGES, ROUNDS, PAGES_AT_ONCE = 16, 4_000, 2, 64

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Input:
    """Some pages' blocks as padded sequences; ``mask`` is 1 where a block is."""

    def __init__(self, pages: list[list[Block]]):
        self.shape = (max(map(len, pages)), len(pages))
        self.mask = np.zeros(self.shape)
        self.main = np.zeros(self.shape)
        self.plain = np.zeros((*self.shape, 4))
        slots, cells, shares = [], [], []
        for b, page in enumerate(pages):
            for t, block in enumerate(page):
                path, said, plain = features(block)
                self.mask[t, b], self.main[t, b], self.plain[t, b] = 1, block.main, plain
                for offset, found in ((0, path), (PATH_SLOTS, said)):
                    slots += [x + offset for x in found]
                    cells += [t * self.shape[1] + b] * len(found)
                    shares += [1 / max(len(found), 1) ** 0.5] * len(found)
        order = np.argsort(slots, kind="stable")
        self.slots, self.cells = np.array(slots, np.int64), np.array(cells, np.int64)
        self.shares, self.order = np.array(shares, np.float32), order

    def project(self, embedding: np.ndarray, plain: np.ndarray) -> np.ndarray:
        out = np.zeros((self.shape[0] * self.shape[1], embedding.shape[1]))
        if len(self.cells):  # the entries of a cell stand together
            first = np.flatnonzero(np.concatenate([[True], np.diff(self.cells) != 0]))
            out[self.cells[first]] = np.add.reduceat(embedding[self.slots] * self.shares[:, None], first, axis=0)
        return out.reshape(*self.shape, -1) + self.plain @ plain

    def gradient(self, error: np.ndarray) -> np.ndarray:
        """The embedding's gradient, from that of the projection."""
        flat = error.reshape(-1, error.shape[-1])
        slots = self.slots[self.order]
        first = np.flatnonzero(np.concatenate([[True], np.diff(slots) != 0]))
        out = np.zeros((PATH_SLOTS + WORD_SLOTS, flat.shape[1]))
        out[slots[first]] = np.add.reduceat(
            flat[self.cells[self.order]] * self.shares[self.order, None], first, axis=0)
        return out


def _run(x: np.ndarray, mask: np.ndarray, own: np.ndarray, steps: range) -> tuple[np.ndarray, list]:
    """One direction of the network; padded steps keep the state."""
    h = c = np.zeros((x.shape[1], UNITS))
    out, kept = np.zeros((*x.shape[:2], UNITS)), []
    for t in steps:
        gates = x[t] + h @ own
        i, f, o = (_sigmoid(gates[:, j * UNITS:(j + 1) * UNITS]) for j in range(3))
        g, m = np.tanh(gates[:, 3 * UNITS:]), mask[t][:, None]
        new = f * c + i * g
        squashed = np.tanh(new)
        kept.append((t, h, c, i, f, o, g, squashed, m))
        h, c = m * o * squashed + (1 - m) * h, m * new + (1 - m) * c
        out[t] = h
    return out, kept


def _back(error: np.ndarray, kept: list, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates' input and of the recurrent weights."""
    dx, d_own = np.zeros((*error.shape[:2], 4 * UNITS)), np.zeros_like(own)
    dh = dc = np.zeros((error.shape[1], UNITS))
    for t, h, c, i, f, o, g, squashed, m in reversed(kept):
        dh = dh + error[t]
        live = m * dh
        d_new = m * dc + live * o * (1 - squashed ** 2)
        gates = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f),
                                live * squashed * o * (1 - o), d_new * i * (1 - g ** 2)], axis=1)
        dx[t], d_own = gates, d_own + h.T @ gates
        dh, dc = (1 - m) * dh + gates @ own.T, (1 - m) * dc + d_new * f
    return dx, d_own


def _forward(x: _Input, w: Weights) -> tuple[np.ndarray, list]:
    steps = range(x.shape[0])
    sides = [_run(x.project(w[f"words{s}"], w[f"plain{s}"]) + w[f"bias{s}"], x.mask, w[f"own{s}"], order)
             for s, order in ((0, steps), (1, steps[::-1]))]
    both = np.concatenate([out for out, _ in sides], axis=2)
    return _sigmoid(both @ w["out"] + w["shift"]), [both, *sides]


def train(seed: int = 3) -> Weights:
    """Train the labeller on made-up pages; takes some seconds on one core."""
    draw, start = random.Random(seed), np.random.default_rng(seed)
    pages = sorted((blocks(training_page(draw)) for _ in range(TRAINING_PAGES)), key=len)
    batches = [_Input(pages[i:i + 32]) for i in range(0, len(pages), 32)]
    w: Weights = {"out": start.normal(0, 0.3, 2 * UNITS), "shift": np.zeros(1)}
    for s in (0, 1):
        w |= {f"words{s}": np.zeros((PATH_SLOTS + WORD_SLOTS, 4 * UNITS)),
              f"plain{s}": start.normal(0, 0.3, (4, 4 * UNITS)), f"own{s}": start.normal(0, 0.2, (UNITS, 4 * UNITS)),
              f"bias{s}": np.concatenate([np.zeros(UNITS), np.ones(UNITS), np.zeros(2 * UNITS)])}
        w[f"words{s}"][:] = start.normal(0, 0.1, w[f"words{s}"].shape)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    for _ in range(ROUNDS):
        for x in draw.sample(batches, len(batches)):
            step += 1
            guess, (both, *sides) = _forward(x, w)
            error = (guess - x.main) * x.mask / x.mask.sum()
            slope = {"out": np.einsum("tb,tbu->u", error, both), "shift": np.array([error.sum()])}
            for s, (_, kept) in enumerate(sides):
                gates, slope[f"own{s}"] = _back(error[..., None] * w["out"][s * UNITS:(s + 1) * UNITS], kept, w[f"own{s}"])
                slope |= {f"words{s}": x.gradient(gates), f"plain{s}": np.einsum("tbp,tbg->pg", x.plain, gates),
                          f"bias{s}": gates.sum(axis=(0, 1))}
            for k, d in slope.items():
                mean[k] += 0.1 * (d - mean[k])
                square[k] += 0.001 * (d * d - square[k])
                w[k] = w[k] - 0.01 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return {k: v.astype(np.float32) for k, v in w.items()}


def label(pages: list[list[Block]], w: Weights) -> list[np.ndarray]:
    """For each page, which of its blocks are main text."""
    out = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    for a in range(0, len(order), PAGES_AT_ONCE):
        part = order[a:a + PAGES_AT_ONCE]
        guess, _ = _forward(_Input([pages[i] for i in part]), w)
        for b, i in enumerate(part):
            out[i] = guess[:len(pages[i]), b] > 0.5
    return out


def extract_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    ``text`` holds the article's blocks in page order, parted by an empty line,
    each with its character references decoded and its white space as single
    spaces.  Null and empty pages, and pages without an article, have an empty
    text.  Repeated rows give repeated results.
    """
    w = weights or train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 4 * PAGES_AT_ONCE):
                part = batch.slice(a, 4 * PAGES_AT_ONCE)
                found = [blocks(x or "") for x in part.column("html").to_pylist()]
                texts = ["\n\n".join(b.text for b, main in zip(page, keep) if main)
                         for page, keep in zip(found, label(found, w))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(x) for x in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])
    kind = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kind['page_id']}, url {kind['url']}, text string, n_chars bigint")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every collected page."""
    return extract_main_text(table(spark, root, "pages"))
