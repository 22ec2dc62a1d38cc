"""Packing documents into fixed-length token sequences without reordering them.

The tokens of consecutive documents form one stream.  Dynamic programming picks
where to cut it: every window holds at most ``length`` tokens, and the sum of
padding and of penalties for cuts inside a document is smallest.  As the cost of
a window is the difference of two terms, one for each end, the best start for
every end is the minimum over a sliding range, kept in a monotone queue.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlens.llm.arrow import slices
from ledgerlens.llm.bpe import encoder, read_tokenizer

SENTENCE_ENDS = (".", "!", "?", "…", "。", "！", "？")
# Cut costs in tokens of padding: between documents, after a sentence, elsewhere.
AT_DOCUMENT, AT_SENTENCE, INSIDE = 0, 16, 64
# A sentence longer than this may also be cut inside, once per so many tokens.
INSIDE_EVERY = 64
# Windows that one run of the dynamic programme covers.
WINDOWS_AT_ONCE = 64


def best_cuts(positions: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Positions of the cuts that minimise padding plus penalties.

    ``positions`` are the allowed cuts in ascending order, the first at the
    start and the last at the end of the stream, no two neighbours more than
    ``length`` apart.  Returns the chosen ones, both ends included.
    """
    at, cost = positions.tolist(), penalties.tolist()
    total, previous = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(at[0], 0)])  # (cost so far + position, cut), smallest first
    for j in range(1, len(at)):
        while at[queue[0][1]] < at[j] - length:
            queue.popleft()
        best, previous[j] = queue[0]
        total[j] = best + length - at[j] + cost[j]
        key = total[j] + at[j]
        while queue and queue[-1][0] > key:
            queue.pop()
        queue.append((key, j))
    chosen, j = [at[-1]], len(at) - 1
    while j:
        j = previous[j]
        chosen.append(at[j])
    return chosen[::-1]


def allowed_cuts(ids: np.ndarray, document_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream of tokens may be cut, and what each cut costs."""
    cost = np.full(len(ids) + 1, -1, dtype=np.int32)
    cost[1:][ends_sentence[ids]] = AT_SENTENCE
    cost[document_ends] = AT_DOCUMENT
    cost[0] = cost[-1] = AT_DOCUMENT
    certain = np.flatnonzero(cost >= 0)
    gaps = np.diff(certain)
    for k in np.flatnonzero(gaps > 2 * INSIDE_EVERY).tolist():
        inside = slice(certain[k] + INSIDE_EVERY, certain[k + 1], INSIDE_EVERY)
        cost[inside] = INSIDE
    positions = np.flatnonzero(cost >= 0)
    return positions, cost[positions]


def ends_within(low: int, high: int, length: int) -> list[int]:
    """Ends of the sequences that hold a window's tokens, from ``low`` to ``high``.

    A sequence whose length is a power of two needs no padding.  So a short window is
    divided into such sequences, unless padding it to ``length`` costs less than the cuts.
    Only a task's last windows are divided, so each cut is priced as one after a sentence.
    """
    size = high - low
    powers = [1 << bit for bit in reversed(range(size.bit_length())) if size >> bit & 1]
    if AT_SENTENCE * (len(powers) - 1) >= length - size:
        return [high]
    return [low + end for end in accumulate(powers)]


class _Stream:
    """The tokens of one task's documents that are not in a sequence yet."""

    def __init__(self, length: int, ends_sentence: np.ndarray, first_sequence: int):
        self.length, self.ends_sentence, self.sequence = length, ends_sentence, first_sequence
        self.documents: list[tuple[int, np.ndarray, int]] = []  # row, tokens left, tokens before them
        self.size = 0

    def add(self, row: int, ids: np.ndarray) -> None:
        self.documents.append((row, ids, 0))
        self.size += len(ids)

    def cut(self, last: bool) -> Iterator[tuple[int, int, np.ndarray, int, int]]:
        """Pieces (row, start, ids, sequence, offset); all but the last window unless it is the end."""
        if not self.size:
            return
        ids = np.concatenate([d for _, d, _ in self.documents])
        ends = np.cumsum([len(d) for _, d, _ in self.documents])
        cuts = best_cuts(*allowed_cuts(ids, ends, self.ends_sentence), self.length)
        if last:
            cuts = cuts[:1] + [end for window in pairwise(cuts) for end in ends_within(*window, self.length)]
        else:
            cuts = cuts[:-1]
        k, begin = 0, 0
        for low, high in zip(cuts, cuts[1:], strict=False):
            at = low
            while at < high:
                row, tokens, before = self.documents[k]
                until = min(high, begin + len(tokens))
                yield row, before + at - begin, tokens[at - begin : until - begin], self.sequence, at - low
                at = until
                if until == begin + len(tokens):
                    begin, k = until, k + 1
            self.sequence += 1
        rest = self.documents[k:]
        if rest and cuts[-1] > begin:
            row, tokens, before = rest[0]
            rest[0] = (row, tokens[cuts[-1] - begin :], before + cuts[-1] - begin)
        self.documents, self.size = rest, int(ends[-1]) - cuts[-1]


def pack(
    df: DataFrame,
    tokenizer: str,
    length: int = 4096,
    end_id: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode documents and pack them, in their order, into sequences of at most ``length`` tokens.

    Each document is its token ids and ``end_id``; a null or empty text is
    ``end_id`` alone.  Every id lies in exactly one piece.  Returns a row per
    piece: the key, ``start`` (the document's ids before it), ``length``, ``ids``
    (packed little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset``.  Sequences are to be padded to ``length``, except those whose length is a
    power of two.  None spans two tasks; the last tokens of a task go into such shorter ones.
    Repeated or null keys do no harm: each row is a document of its own.
    """
    spec = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    schema = T.StructType(
        [df.schema[key]]
        + [T.StructField(n, T.LongType()) for n in ("start", "length")]
        + [T.StructField("ids", T.BinaryType())]
        + [T.StructField(n, T.LongType()) for n in ("doc_tokens", "sequence_id", "offset")]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(spec.value)
        vocabulary = own.final.get_vocab()
        ends_sentence = np.zeros(max([end_id, *vocabulary.values(), *own.special.values()]) + 1, dtype=bool)
        ends_sentence[[i for t, i in vocabulary.items() if t.removesuffix("</w>").endswith(SENTENCE_ENDS)]] = True
        stream = _Stream(length, ends_sentence, TaskContext.get().partitionId() << 32)
        keys: dict[int, tuple] = {}
        tail = np.array([end_id], dtype="<i4").tobytes()
        rows = 0

        def pieces(last: bool) -> Iterator[pa.RecordBatch]:
            out = [
                (keys[row][0], start, len(ids), ids.tobytes(), keys[row][1], sequence, offset)
                for row, start, ids, sequence, offset in stream.cut(last)
            ]
            for row in keys.keys() - {row for row, _, _ in stream.documents}:
                del keys[row]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=schema.names
                )

        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            types[0] = batch.schema.field(key).type
            for part in slices(batch):
                packed = own.encode(part.column(text).to_pylist())
                for name, ids in zip(part.column(key).to_pylist(), packed, strict=True):
                    tokens = np.frombuffer(ids + tail, dtype="<i4")
                    keys[rows] = (name, len(tokens))
                    stream.add(rows, tokens)
                    rows += 1
                    if stream.size >= WINDOWS_AT_ONCE * length:
                        yield from pieces(last=False)
        yield from pieces(last=True)

    return df.select(key, text).mapInArrow(run, schema)
