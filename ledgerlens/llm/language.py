"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams.  The weights are trained
with follow-the-regularized-leader updates, whose elastic-net penalties keep most
of them at zero, and the scores are calibrated by a temperature fitted on texts
left out of training.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.arrow import add_columns, slices

UNKNOWN = "und"
BUCKETS = 1 << 13
# Odd multipliers that spread the letters of an n-gram over the buckets, for n from 1 to 3.
SPREAD = ((2654435761,), (2246822519, 3266489917), (668265263, 374761393, 2869860233))
LETTER = regex.compile(r"\p{L}")


def ngram_counts(text: str) -> np.ndarray:
    """How often the n-grams of each bucket occur in a text; anything but letters counts as a gap."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    # ASCII signs and digits say nothing about the language.
    codes = np.where((codes < 97) | ((codes > 122) & (codes < 170)), np.uint32(32), codes)
    total = np.zeros(BUCKETS, dtype=np.float32)
    for factors in SPREAD:
        size = len(codes) - len(factors) + 1
        if size < 1:
            break
        mixed = sum(codes[i : i + size] * np.uint32(f) for i, f in enumerate(factors))
        total += np.bincount(mixed >> np.uint32(19), minlength=BUCKETS)
    return total


def pack(counts: np.ndarray) -> bytes:
    """The filled buckets of a text, then their counts, as 32-bit integers."""
    filled = np.flatnonzero(counts)
    return np.concatenate([filled, counts[filled]]).astype("<u4").tobytes()


def unpack(texts: list[bytes]) -> np.ndarray:
    """One row of counts for each packed text."""
    counts = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    for row, packed in zip(counts, texts, strict=True):
        filled, found = np.frombuffer(packed, "<u4").reshape(2, -1)
        row[filled] = found
    return counts


@dataclasses.dataclass(frozen=True)
class Model:
    """Languages with their weights per bucket, and the temperature of their scores."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> np.ndarray:
        found = np.log1p(counts) * self.idf
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _softmax(features @ self.weights.T / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train(
    features: Callable[[np.ndarray], np.ndarray],
    labels: np.ndarray,
    classes: int,
    epochs: int = 8,
    batch: int = 16,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.002,
    l2: float = 0.01,
) -> np.ndarray:
    """Weights by proximal follow-the-regularized-leader with elastic-net penalties.

    ``features`` gives the vectors of some rows, so only one batch of them is held at a time.
    """
    z, squares = np.zeros((2, classes, BUCKETS), dtype=np.float32)
    weights = np.zeros_like(z)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for rows in np.array_split(order.permutation(len(labels)), max(1, len(labels) // batch)):
            vectors = features(rows)
            error = _softmax(vectors @ weights.T)
            error[np.arange(len(rows)), labels[rows]] -= 1
            gradient = error.T @ vectors / len(rows)
            grown = squares + gradient**2
            z += gradient - (np.sqrt(grown) - np.sqrt(squares)) / alpha * weights
            squares = grown
            shrunk = np.sign(z) * l1 - z
            weights = np.where(np.abs(z) > l1, shrunk / ((beta + np.sqrt(squares)) / alpha + l2), 0).astype(np.float32)
    return weights


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-out labels are most likely."""
    choices = np.geomspace(0.02, 5, 60)
    losses = [-np.log(np.maximum(_softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def inverse_frequencies(df: DataFrame, text: str) -> np.ndarray:
    """The inverse document frequency of every bucket over all rows of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                for value in part.column(0).to_pylist():
                    found[:-1] += ngram_counts(value or "") > 0
                    found[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(found)], names=["bucket", "rows"])

    counts = np.zeros(BUCKETS + 1)
    for bucket, rows in df.select(text).mapInArrow(run, "bucket long, rows long").groupBy("bucket").agg(F.sum("rows")).collect():
        counts[bucket] = rows
    return np.log((1 + counts[-1]) / (1 + counts[:-1])).astype(np.float32) + 1


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang", per_language: int = 500) -> Model | None:
    """Learn from at most ``per_language`` texts of each language, chosen by a hash of their key.

    Document frequencies cover every labelled text.  Rows without a key, text or
    label teach nothing; without any others there is no model.
    """
    labelled = labelled.where(F.col(key).isNotNull() & F.col(text).isNotNull() & F.col(label).isNotNull())
    # Only hashes low enough for about four times the texts wanted are ranked, so no task sees a whole language.
    # There is one count per language, far less than the model holds for each.
    counts = labelled.groupBy(label).agg(F.approx_count_distinct(key).alias("_texts"))
    low = (F.col("_hash") / 2.0**63 + 1) / 2 <= 4 * per_language / F.col("_texts")
    ranked = labelled.select(key, label, F.xxhash64(key).alias("_hash")).join(F.broadcast(counts), label).where(low)
    ranked = ranked.select(key, label, "_hash").distinct()
    by_hash = Window.partitionBy(label).orderBy("_hash", key)
    chosen = ranked.withColumn("_n", F.row_number().over(by_hash)).where(F.col("_n") <= per_language).collect()
    if not chosen:
        return None
    counted = add_columns(
        labelled.where(F.col(key).isin([r[key] for r in chosen])).select(label, text).limit(len(chosen)),
        [T.StructField("counts", T.BinaryType())],
        lambda: lambda batch: [pa.array([pack(ngram_counts(t)) for t in batch.column(text).to_pylist()], pa.binary())],
        keep=[label],
    ).collect()
    languages = sorted({r[label] for r in counted})
    model = Model(languages, inverse_frequencies(labelled, text), np.zeros((len(languages), BUCKETS), np.float32))
    labels = np.array([languages.index(r[label]) for r in counted])

    def features(rows: np.ndarray) -> np.ndarray:
        return model.features(unpack([counted[i]["counts"] for i in rows]))

    taught, left_out = (np.flatnonzero((np.arange(len(labels)) % 5 == 4) == out) for out in (False, True))
    weights = train(lambda rows: features(taught[rows]), labels[taught], len(languages))
    scores = [features(rows) @ weights.T for rows in np.array_split(left_out, 1 + len(left_out) // 64)]
    temperature = best_temperature(np.concatenate(scores), labels[left_out]) if len(left_out) else 1.0
    return dataclasses.replace(model, weights=weights, temperature=temperature)


def predict(df: DataFrame, model: Model | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, from the whole text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there is no model.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def start():
        own = shared.value

        def predicted(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = batch.column(text).to_pylist()
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            known = [i for i, t in enumerate(texts) if own and t and LETTER.search(t)]
            for first in range(0, len(known), 64):
                rows = known[first : first + 64]
                found = own.probabilities(own.features(np.stack([ngram_counts(texts[i]) for i in rows])))
                for i, best, score in zip(rows, found.argmax(axis=1), found.max(axis=1), strict=True):
                    names[i], scores[i] = own.languages[best], float(score)
            return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

        return predicted

    return add_columns(df, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())], start, keep)
