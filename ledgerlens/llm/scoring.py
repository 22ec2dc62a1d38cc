"""Log-probabilities of texts under a word count model and a causal attention model.

The attention model reads subword ids.  It predicts the class of the next subword
from the classes before it, by one masked attention head over a window, and the
subword within its class by frequency.  Windows overlap: each scores only the
tokens that the one before it has not, with the older half as context.

Everything is learned from all texts to learn from.  Subwords, their neighbours and
the classes that follow each other are counted; from these counts the weights start.
Then every task fits them to all windows of its texts, and the results are averaged.
Few texts are gone through several times.
"""

from __future__ import annotations

import copy
import dataclasses
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.arrow import add_columns, slices
from ledgerlens.llm.bpe import Encoder, encoder, read_tokenizer
from ledgerlens.llm.words import word_hashes
from ledgerlens.session import stored

CLASSES, WIDTH, WINDOW = 64, 16, 32
SCORED = WINDOW // 2
START = CLASSES  # the class that stands before a text
END_TOKEN = "<|endoftext|>"
# Frequent subwords and all others, before and after a subword.
BESIDE = 2 * (CLASSES + 1)
# Windows of one step, and how many are gone through at least, in at most so many rounds.
BATCH, LEAST_WINDOWS, MOST_ROUNDS = 128, 100_000, 8
# Words whose counts every task holds; the others are looked up by a join.
SHARED_WORDS = 200_000


@dataclasses.dataclass
class Attention:
    """Class of each subword, its share of the class, and the attention weights."""

    classes: np.ndarray
    within: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    output: np.ndarray
    previous: np.ndarray

    @classmethod
    def new(cls, counts: np.ndarray, classes: np.ndarray, follow: np.ndarray) -> Attention:
        """Weights that know each subword's share of its class and how often classes follow each other."""
        counts = counts + 0.1
        within = np.log(counts / np.bincount(classes, counts, minlength=CLASSES)[classes])
        follow = follow.reshape(CLASSES + 1, CLASSES) + 0.1
        previous = np.log(follow / follow.sum(axis=1, keepdims=True)).astype(np.float32)
        draw = np.random.default_rng(0)
        shapes = [(CLASSES + 1, WIDTH)] * 3 + [(WINDOW,), (WIDTH, CLASSES)]
        return cls(classes, within, *(draw.normal(0, 0.1, s).astype(np.float32) for s in shapes), previous)

    def weights(self) -> list[np.ndarray]:
        return [self.query, self.key, self.value, self.distance, self.output, self.previous]

    def gradients(self, seen: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over windows of classes and the classes that follow them."""
        length, root = seen.shape[1], WIDTH**0.5
        apart = np.arange(length)[:, None] - np.arange(length)[None, :]
        near = np.where(apart >= 0, np.exp(self.distance[np.maximum(apart, 0)]), np.float32(0))
        cells = seen[:, :, None] * (CLASSES + 1) + seen[:, None, :]
        attended = np.exp(self.query @ self.key.T / root).ravel()[cells]
        attended *= near
        attended *= 1 / (attended @ np.ones((length, 1), np.float32))
        v = self.value.take(seen, axis=0)
        mixed = (attended @ v).reshape(-1, WIDTH)
        error = mixed @ self.output
        error += self.previous.take(seen.ravel(), axis=0)
        np.exp(error, out=error)
        error *= 1 / (error @ np.full((CLASSES, 1), wanted.size, np.float32))
        error[np.arange(wanted.size), wanted.ravel()] -= np.float32(1 / wanted.size)
        above = error @ self.output.T
        to_scores = above.reshape(v.shape) @ v.transpose(0, 2, 1)
        to_scores -= (mixed * above).sum(axis=1).reshape(-1, length, 1)
        to_scores *= attended
        by_pair = np.bincount(cells.ravel(), to_scores.ravel(), minlength=(CLASSES + 1) ** 2).reshape(CLASSES + 1, -1)
        by_distance = np.bincount(np.maximum(apart, 0).ravel(), (to_scores.sum(axis=0) * (apart >= 0)).ravel(), minlength=WINDOW)
        to_values = (attended.transpose(0, 2, 1) @ above.reshape(v.shape)).reshape(-1, WIDTH)
        by_class = _sums(seen.ravel(), np.concatenate([to_values, error], axis=1))
        return [by_pair @ self.key / root, by_pair.T @ self.query / root, by_class[:, :WIDTH], by_distance, mixed.T @ error, by_class[:, WIDTH:]]

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each sequence of ids."""
        pair = np.exp(self.query @ self.key.T / np.sqrt(WIDTH)).astype(np.float32)
        apart = np.arange(SCORED)[:, None] + SCORED - np.arange(WINDOW)[None, :]
        near = np.where(apart >= 0, np.exp(self.distance[np.maximum(apart, 0)]), 0).astype(np.float32)
        pair = np.pad(pair, ((0, 1), (0, 1)))  # places before a text carry no weight
        value, previous = np.pad(self.value, ((0, 1), (0, 0))), np.pad(self.previous, ((0, 1), (0, 0)))
        none = CLASSES + 1
        totals = np.zeros(len(texts))
        counts = [-(-len(t) // SCORED) for t in texts]
        seen = np.full(sum(counts) * SCORED + len(texts) * SCORED, none, dtype=np.int64)
        wanted = np.zeros_like(seen)
        at, windows, owner = 0, [], np.repeat(np.arange(len(texts)), counts)
        for text, count in zip(texts, counts, strict=True):  # half a window of nothing, then the text one step late
            classes, begin = self.classes[text], at + SCORED
            seen[begin], seen[begin + 1 : begin + len(text)] = START, classes[:-1]
            wanted[begin : begin + len(text)] = classes
            windows.append(np.arange(count) * SCORED + at)
            at = begin + count * SCORED
            totals[len(windows) - 1] = self.within[text].sum()
        starts = np.concatenate(windows)
        for first in range(0, len(starts), 128):
            rows = starts[first : first + 128, None] + np.arange(WINDOW)
            context, asked = seen[rows], seen[rows[:, SCORED:]]
            weight = pair.ravel()[asked[:, :, None] * (none + 1) + context[:, None, :]]
            weight *= near
            mixed = weight @ value.take(context, axis=0) / np.maximum(weight @ np.ones((WINDOW, 1), np.float32), np.float32(1e-30))
            logits = (mixed.reshape(-1, WIDTH) @ self.output).reshape(-1, SCORED, CLASSES)
            logits += previous.take(asked, axis=0)
            chosen = np.take_along_axis(logits, wanted[rows[:, SCORED:]][..., None], 2)[..., 0]
            found = np.where(asked != none, chosen - np.log(np.exp(logits, out=logits) @ np.ones(CLASSES, np.float32)), 0)
            totals += np.bincount(owner[first : first + 128], found.sum(axis=1), minlength=len(texts))
        return totals / np.log(10)


def _sums(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the rows of each class."""
    order = np.argsort(classes.astype(np.uint8), kind="stable")
    found, starts = np.unique(classes[order], return_index=True)
    total = np.zeros((CLASSES + 1, rows.shape[1]), dtype=np.float32)
    total[found] = np.add.reduceat(rows[order], starts)
    return total


def neighbours(texts: list[np.ndarray], frequent: np.ndarray, size: int) -> np.ndarray:
    """For each subword and each one next to it in a text, subword * BESIDE + the neighbour's place and side."""
    column = np.full(size, CLASSES)
    column[frequent] = np.arange(len(frequent))
    ids = np.concatenate(texts).astype(np.int64)
    followed = np.ones(len(ids), dtype=bool)
    followed[np.cumsum([len(t) for t in texts]) - 1] = False
    at = np.flatnonzero(followed)
    one, two = ids[at], ids[at + 1]
    return np.concatenate([two * BESIDE + column[one], one * BESIDE + CLASSES + 1 + column[two]])


def most_frequent(counts: np.ndarray) -> np.ndarray:
    return np.argsort(-counts, kind="stable")[:CLASSES]


def subword_classes(counts: np.ndarray, beside: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Group subwords by the frequent ones that stand next to them (k-means)."""
    beside = beside.reshape(len(counts), BESIDE).astype(np.float32)
    shape = np.sqrt(beside / np.maximum(beside.sum(axis=1, keepdims=True), 1))
    centres = shape[most_frequent(counts)]
    for _ in range(rounds):
        found = np.argmax(shape @ centres.T - 0.5 * (centres**2).sum(axis=1), axis=1)
        for c in range(len(centres)):
            own = found == c
            if counts[own].sum():
                centres[c] = np.average(shape[own], axis=0, weights=np.sqrt(counts[own]))
    return found


def windows(texts: list[np.ndarray], classes: np.ndarray) -> np.ndarray:
    """All texts as windows of classes, each with the classes that follow; the last is filled up from the first."""
    wanted = classes[np.concatenate(texts)].astype(np.uint8)
    seen = np.roll(wanted, 1)
    seen[np.cumsum([0, *(len(t) for t in texts[:-1])])] = START
    shape = -(-len(wanted) // WINDOW), WINDOW
    return np.stack([np.resize(seen, shape), np.resize(wanted, shape)], axis=1)


def following(texts: list[np.ndarray], classes: np.ndarray) -> np.ndarray:
    """For each subword, the class before it (``START`` at the start of a text) * CLASSES + its own."""
    own = classes[np.concatenate(texts)]
    before = np.roll(own, 1)
    before[np.cumsum([0, *(len(t) for t in texts[:-1])])] = START
    return before * CLASSES + own


def descend(model: Attention, batches: Iterable[np.ndarray], rate: float = 0.01) -> None:
    """Improve the weights in place by one step of Adam for each batch of windows, in ever shorter steps."""
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights()]
    for step, rows in enumerate(batches, 1):
        found = model.gradients(*rows.astype(np.int64).transpose(1, 0, 2))
        for w, g, (first, second) in zip(model.weights(), found, moments, strict=True):
            first += 0.1 * (g - first)
            second += 0.01 * (g**2 - second)
            w -= rate / (1 + step / 50) ** 0.5 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)


def train(texts: list[np.ndarray], size: int, steps: int = 500) -> Attention:
    """Fit the model to sequences of ids below ``size`` that are all in memory."""
    counts = np.bincount(np.concatenate(texts), minlength=size)
    beside = np.bincount(neighbours(texts, most_frequent(counts), size), minlength=size * BESIDE)
    classes = subword_classes(counts, beside)
    model = Attention.new(counts, classes, np.bincount(following(texts, classes), minlength=(CLASSES + 1) * CLASSES))
    rows = windows(texts, classes)
    descend(model, (np.take(rows, np.arange(i * BATCH, (i + 1) * BATCH), axis=0, mode="wrap") for i in range(steps)))
    return model


def _texts(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[list[np.ndarray]]:
    """The sequences of ids in the first column, a slice at a time."""
    for batch in batches:
        for part in slices(batch):
            if part.num_rows:
                yield [np.frombuffer(ids, kind) for ids in part.column(0).to_pylist()]


def _counted(ids: DataFrame, kind: np.dtype, size: int, cells: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray:
    """How often each number below ``size`` is among those that ``cells`` gives for all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for texts in _texts(batches, kind):
            total += np.bincount(cells(texts), minlength=size)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(total[filled])], ["cell", "n"])

    found = ids.mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size, dtype=np.int64)
    total[found["cell"].to_numpy()] = found["n"].to_numpy()
    return total


def fit(ids: DataFrame, kind: np.dtype, size: int) -> Attention:
    """Learn from all rows of ``ids``, whose one column holds sequences of numbers of a ``kind`` below ``size``."""
    counts = _counted(ids, kind, size, np.concatenate)
    frequent = most_frequent(counts)
    beside = _counted(ids, kind, size * BESIDE, lambda texts: neighbours(texts, frequent, size))
    classes = subword_classes(counts, beside)
    model = Attention.new(counts, classes, _counted(ids, kind, (CLASSES + 1) * CLASSES, lambda texts: following(texts, classes)))
    for _ in range(min(MOST_ROUNDS, -(-LEAST_WINDOWS * WINDOW // int(counts.sum())))):
        go_through(ids, kind, model)
    return model


def go_through(ids: DataFrame, kind: np.dtype, model: Attention) -> int:
    """Fit the weights to all windows of all texts: each task to its own, then the average of all tasks.

    Returns the number of windows.
    """
    shared = ids.sparkSession.sparkContext.broadcast(model)

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, used = copy.deepcopy(shared.value), 0

        def batched() -> Iterator[np.ndarray]:
            nonlocal used
            held = np.empty((0, 2, WINDOW), dtype=np.uint8)
            for texts in _texts(batches, kind):
                held = np.concatenate([held, windows(texts, own.classes)])
                while len(held) >= BATCH:
                    used += BATCH
                    yield held[:BATCH]
                    held = held[BATCH:]
            if len(held):
                used += len(held)
                yield held

        descend(own, batched())
        found = np.concatenate([w.ravel() for w in own.weights()]).astype(np.float64) * used
        columns = [pa.array(np.arange(len(found))), pa.array(found), pa.array(np.full(len(found), used))]
        yield pa.RecordBatch.from_arrays(columns, ["place", "total", "used"])

    together = ids.mapInArrow(fitted, "place long, total double, used long").groupBy("place")
    found = together.agg((F.sum("total") / F.sum("used")).alias("mean"), F.sum("used").alias("used")).orderBy("place").toArrow()
    mean = found["mean"].to_numpy()
    at = 0
    for w in model.weights():
        w[...] = mean[at : at + w.size].reshape(w.shape)
        at += w.size
    return found["used"][0].as_py()


def _ids(own: Encoder, texts: list[str | None]) -> list[np.ndarray]:
    end = own.special[END_TOKEN].to_bytes(4, "little")
    return [np.frombuffer(ids + end, dtype="<i4") for ids in own.encode(texts)]


def word_counts(df: DataFrame, text: str, at_once: int = 4_000_000) -> DataFrame:
    """How often each word, by its hash, occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def counted() -> pa.RecordBatch:
            words, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))], ["word", "n"])

        for batch in batches:
            for part in slices(batch):
                for value in part.column(0).to_pylist():
                    held.append(word_hashes(value))
                    size += len(held[-1])
                if size >= at_once:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return df.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> DataFrame:
    """The words above the lowest step of frequency that leaves at most ``SHARED_WORDS`` of them."""
    step = F.floor(8 * F.log2("n")).cast("int")
    found, least = 0, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        found += row["count"]
        if found > SHARED_WORDS:
            break
        least = row["step"]
    return counts.where(F.lit(False) if least is None else step >= least)


def score_texts(df: DataFrame, learn: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text; a null one counts as empty.

    Both models learn from all rows where the column ``learn`` is true.
    Adds ``n_tokens`` and ``n_known`` (words and one end), ``train_tokens``,
    ``base_score`` (the sum of log10((c + 0.5) / (N + 0.5 * (V + 1)))) and ``score``;
    returns them with the key and ``learn``.  Without rows to learn from every word
    is unknown and ``score`` is null.
    """
    learned = df.where(F.col(learn))
    counts = stored(word_counts(learned, text), "word-counts")
    texts, total, different = learned.count(), *counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, different = total + texts, different + (texts > 0)
    least = np.log10(total + 0.5 * (different + 1))
    common = _frequent(counts).toPandas().sort_values("word")

    spec = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    size = max(encoder(spec.value).special.values()) + 1
    kind = np.min_scalar_type(size)
    shared = df.sparkSession.sparkContext.broadcast((common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64)))

    def start():
        words, known = shared.value
        worth = np.append(np.log10(known + 0.5), 0.0)
        own = encoder(spec.value)

        def scored(batch: pa.RecordBatch) -> list[pa.Array]:
            values = batch.column(text).to_pylist()
            figures, rare = [], []
            for value in values:
                found = word_hashes(value).view(np.int64)
                at = np.searchsorted(words, found)
                hit = np.append(words, 0)[at] == found if len(words) else np.zeros(len(found), dtype=bool)
                hit &= at < len(words)
                figures.append((len(found) + 1, int(hit.sum()), float(worth[at[hit]].sum())))
                rare.append(found[~hit])
            ids = [found.astype(kind).tobytes() for found in _ids(own, values)]
            n, hits, sums = zip(*figures, strict=True)
            return [pa.array(n, pa.int64()), pa.array(hits, pa.int64()), pa.array(sums, pa.float64()), pa.array(rare, pa.list_(pa.int64())), pa.array(ids, pa.binary())]

        return scored

    fields = [("n_tokens", T.LongType()), ("_hits", T.LongType()), ("_sum", T.DoubleType()), ("_rare", T.ArrayType(T.LongType())), ("_ids", T.BinaryType())]
    partly = add_columns(df, [T.StructField(*f) for f in fields], start, [key, learn])
    partly = stored(partly.withColumn("_row", F.monotonically_increasing_id()), "partly-scored")
    model = df.sparkSession.sparkContext.broadcast(fit(partly.where(learn).select("_ids"), kind, size) if texts else None)

    def attention():
        def scored(batch: pa.RecordBatch) -> list[pa.Array]:
            ids = [np.frombuffer(found, kind) for found in batch.column("_ids").to_pylist()]
            return [pa.array([None] * len(ids) if model.value is None else model.value.score(ids), pa.float64())]

        return scored

    rest = partly.select("_row", F.explode("_rare").alias("word")).join(counts, "word")
    rest = rest.groupBy("_row").agg(F.count(F.lit(1)).alias("_more"), F.sum(F.log10(F.col("n") + 0.5)).alias("_worth"))
    known = F.col("_hits") + F.coalesce("_more", F.lit(0)) + F.lit(int(texts > 0))
    worth = F.col("_sum") + F.coalesce("_worth", F.lit(0.0)) + F.lit(float(np.log10(texts + 0.5)) if texts else 0.0)
    unknown = F.col("n_tokens") - F.col("n_known")
    whole = add_columns(partly.drop("_rare"), [T.StructField("score", T.DoubleType())], attention, [key, learn, "n_tokens", "_hits", "_sum", "_row"])
    return (
        whole.join(rest, "_row", "left")
        .withColumn("n_known", known.cast("long"))
        .select(
            key,
            learn,
            "n_tokens",
            "n_known",
            F.lit(total).cast("long").alias("train_tokens"),
            (worth + unknown * float(np.log10(0.5)) - F.col("n_tokens") * float(least)).alias("base_score"),
            "score",
        )
    )
