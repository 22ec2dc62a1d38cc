"""Main text of web pages by a recurrent block labeller.

A page is a sequence of blocks, the runs of text between block-level tags.  A
bidirectional LSTM reads a vector for each block, hashed from its tag path and
its words, and labels every block with the whole page in view.  It learns from
pages whose own markup says which blocks belong to the article.
"""

from __future__ import annotations

import dataclasses
import functools
import html
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.arrow import add_columns

# An svg may close itself.  A tag whose quotes don't pair up ends at the next ">".
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"'/]|/(?!>)|\"[^\"]*\"|'[^']*')*+/>|<(script|style|noscript|template|iframe|svg|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*>)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.IGNORECASE)
# Tags that do not end a block, tags without content, and tags that close an open one of their kind.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr img".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_NEXT = set("p li dt dd tr td th option".split())
# Markup that names the article, and markup that names what surrounds it.
ARTICLE = set("article main".split())
AROUND = set(
    "head nav menu header footer aside sidebar form button ad ads advert advertisement banner promo sponsored cookie consent notice"
    " popup modal comment comments respond related share social breadcrumb breadcrumbs pagination newsletter subscribe widget".split()
)
PATH, WORDS, EXTRA, HIDDEN = 96, 32, 4, 12
INPUT = PATH + WORDS + EXTRA
# Blocks of a page that one step of training reads.
WINDOW = 200


def blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The tag path and text of each block, in page order, white space made single."""
    found: list[tuple[tuple[str, ...], str]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []

    def close() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            found.append((tuple(n for _, names in stack for n in names), joined))
        text.clear()

    at = 0
    for m in TOKENS.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        tag = m[3] and m[3].lower()
        if not tag or tag in INLINE:
            continue
        close()
        if m[2]:
            depth = max((i for i, (t, _) in enumerate(stack) if t == tag), default=None)
            if depth is not None:
                del stack[depth:]
        elif tag not in EMPTY:
            if tag in CLOSED_BY_NEXT and stack and stack[-1][0] == tag:
                stack.pop()
            own = [n for value in NAMES.findall(m[4]) for n in re.split(r"[\s_-]+", value.lower()) if n] if "=" in m[4] else []
            stack.append((tag, (tag, *own)))
    text.append(page[at:])
    close()
    return found


def labels(page: list[tuple[tuple[str, ...], str]]) -> list[bool]:
    """Which blocks the markup itself assigns to the article."""
    has_article = any(ARTICLE & set(path) for path, _ in page)
    return [not AROUND & set(path) and (not has_article or bool(ARTICLE & set(path))) for path, _ in page]


@functools.lru_cache(maxsize=50_000)
def _bucket(word: str, size: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % size


def vectors(page: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """One row per block: its path, its words, its length and its place."""
    out = np.zeros((len(page), INPUT), dtype=np.float32)
    for i, (path, text) in enumerate(page):
        out[i, [_bucket(n, PATH) for n in path]] = 1
        words = text.lower().split()
        np.add.at(out[i], [PATH + _bucket(w, WORDS) for w in words], 3.2 / max(32, len(words)))
        out[i, -EXTRA:] = np.log1p(len(words)) / 5, text[-1] in ".!?", i / len(page), 1
    return out


@dataclasses.dataclass
class Labeller:
    """Weights of the two directions and of the output."""

    inputs: np.ndarray
    states: np.ndarray
    output: np.ndarray

    @classmethod
    def new(cls, seed: int = 0) -> Labeller:
        draw = np.random.default_rng(seed)
        sizes = (2, INPUT, 4 * HIDDEN), (2, HIDDEN, 4 * HIDDEN), (2 * HIDDEN + 1,)
        return cls(*(draw.normal(0, 0.15, size).astype(np.float32) for size in sizes))

    def forward(self, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
        """Probability of each block, for pages padded to one length; ``there`` marks real blocks."""
        sides, memory = [], []
        for side in (0, 1):
            steps = range(x.shape[1]) if side == 0 else range(x.shape[1] - 1, -1, -1)
            drive = x @ self.inputs[side]
            h = c = np.zeros((x.shape[0], HIDDEN), dtype=np.float32)
            out, kept = np.zeros((*x.shape[:2], HIDDEN), dtype=np.float32), []
            for t in steps:
                gates = drive[:, t] + h @ self.states[side]
                opened, new = _sigmoid(gates[:, : 3 * HIDDEN]), np.tanh(gates[:, 3 * HIDDEN :])
                i, f, o = np.split(opened, 3, axis=1)
                here = there[:, t, None]
                before = h, c
                c = here * (f * c + i * new)
                h = here * o * np.tanh(c)
                out[:, t] = h
                kept.append((t, i, f, o, new, c, *before, here))
            sides.append(out)
            memory.append(kept)
        joined = np.concatenate([*sides, np.ones((*x.shape[:2], 1), dtype=np.float32)], axis=2)
        return _sigmoid(joined @ self.output), [joined, memory]

    def gradients(self, x: np.ndarray, there: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, by backpropagation through both directions."""
        found, (joined, memory) = self.forward(x, there)
        error = (found - wanted) * there / there.sum()
        inputs, states = np.zeros_like(self.inputs), np.zeros_like(self.states)
        for side in (0, 1):
            above = error[..., None] * self.output[side * HIDDEN : (side + 1) * HIDDEN]
            dh = dc = np.zeros((x.shape[0], HIDDEN), dtype=np.float32)
            for t, i, f, o, new, c, h_before, c_before, here in reversed(memory[side]):
                dh = (dh + above[:, t]) * here
                tanh = np.tanh(c)
                dc = (dc + dh * o * (1 - tanh**2)) * here
                parts = dc * new * i * (1 - i), dc * c_before * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - new**2)
                gates = np.concatenate(parts, axis=1)
                inputs[side] += x[:, t].T @ gates
                states[side] += h_before.T @ gates
                dh, dc = gates @ self.states[side].T, dc * f
        return [inputs, states, np.einsum("bt,bth->h", error, joined)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, there = np.zeros((len(pages), longest, INPUT), dtype=np.float32), np.zeros((len(pages), longest), dtype=np.float32)
    for i, page in enumerate(pages):
        x[i, : len(page)], there[i, : len(page)] = page, 1
    return x, there


def train(pages: list[list[tuple[tuple[str, ...], str]]], steps: int = 300, batch: int = 16, rate: float = 0.02) -> Labeller:
    """Fit a labeller to pages whose markup gives the labels, by Adam."""
    model, draw = Labeller.new(), np.random.default_rng(1)
    examples = [(vectors(p), np.array(labels(p), dtype=np.float32)) for p in pages if p]
    weights = [model.inputs, model.states, model.output]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1 if examples else 1):
        chosen = draw.integers(len(examples), size=min(batch, len(examples)))
        # Each time another window of a long page.
        starts = [draw.integers(max(1, len(examples[i][1]) - WINDOW + 1)) for i in chosen]
        x, there = _padded([examples[i][0][at : at + WINDOW] for i, at in zip(chosen, starts, strict=True)])
        wanted = np.zeros_like(there)
        for row, (i, at) in enumerate(zip(chosen, starts, strict=True)):
            found = examples[i][1][at : at + WINDOW]
            wanted[row, : len(found)] = found
        for w, g, (first, second) in zip(weights, model.gradients(x, there, wanted), moments, strict=True):
            first += 0.1 * (g - first)
            second += 0.01 * (g**2 - second)
            w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    return model


def fit(pages: DataFrame, key: str = "page_id", page: str = "html", most_pages: int = 300) -> Labeller:
    """Learn from at most ``most_pages`` pages, chosen by a hash of their key."""
    some = pages.where(F.col(page).isNotNull()).select(key).orderBy(F.xxhash64(key), key).limit(most_pages).collect()
    rows = pages.where(F.col(key).isin([r[key] for r in some])).select(page).limit(most_pages).collect()
    return train([blocks(r[page] or "") for r in rows])


def main_text(pages: DataFrame, model: Labeller, page: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the blocks labelled as article, one per line; empty for a null or empty page."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def start():
        own = shared.value

        def extracted(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [blocks(p or "") for p in batch.column(page).to_pylist()]
            texts = [""] * len(found)
            order = sorted((i for i, p in enumerate(found) if p), key=lambda i: len(found[i]))
            while order:  # pages of like length together, few at a time if they are long
                size = max(1, min(64, 20_000 // len(found[order[-1]])))
                part, order = order[-size:], order[:-size]
                chances, _ = own.forward(*_padded([vectors(found[i]) for i in part]))
                for i, chance in zip(part, chances, strict=True):
                    texts[i] = "\n".join(text for (_, text), c in zip(found[i], chance, strict=False) if c > 0.5)
            return [pa.array(texts, pa.string())]

        return extracted

    return add_columns(pages, [T.StructField("text", T.StringType())], start, keep)
