"""Turning documents into fill-in-the-middle examples, and back.

A text is cut twice, into prefix, middle and suffix, and the middle moves to the
end, behind markers.  Cuts fall between lines or between characters.  Texts stay
UTF-8 bytes throughout; code points and bytes are converted through an index of
the multibyte characters alone, so plain ASCII needs no index at all.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.arrow import add_columns

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class CharacterIndex:
    """Where the multibyte characters of a text stand, and how many bytes each adds.

    The character at place p starts at byte p plus the extra bytes of all multibyte
    characters before it.
    """

    def __init__(self, data: np.ndarray):
        leads = np.flatnonzero(data >= 0xC0)
        lead = data[leads]
        extra = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.added = np.concatenate(([0], np.cumsum(extra)))
        self.starts = leads
        self.places = leads - self.added[:-1]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        """Byte offsets of cuts given in code points."""
        return places + self.added[np.searchsorted(self.places, places)]

    def to_places(self, offsets: np.ndarray) -> np.ndarray:
        """Code points before cuts given as byte offsets between characters."""
        return offsets - self.added[np.searchsorted(self.starts, offsets)]


@dataclass(frozen=True)
class Markers:
    """The strings that stand before prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        names = (self.prefix, self.suffix, self.middle)
        ends = {name[i:] for name in names for i in range(1, len(name))}
        starts = {name[:i] for name in names for i in range(1, len(name))}
        inside = sum(one in other for one in names for other in names) > len(names)
        if not all(names) or inside or ends & starts:
            raise ValueError("no marker may hold another, or end as one starts")

    @property
    def pattern(self) -> str:
        return "|".join(rf"\Q{name}\E" for name in (self.prefix, self.suffix, self.middle))


def draws(seed: int, key: object) -> list[int]:
    """Four fixed 32-bit numbers for a document."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return np.frombuffer(digest[:16], ">u4").tolist()


def cuts(data: np.ndarray, unit: str, first: int, second: int) -> tuple[int, list[int], list[int]]:
    """The number of units, and both cuts in bytes and in code points.

    A line ends with its line feed; the last one may lack it.
    """
    index = CharacterIndex(data)
    if unit == "line":
        ends = np.flatnonzero(data == 10) + 1
        if len(data) and data[-1] != 10:
            ends = np.append(ends, len(data))
        count = len(ends)
        chosen = np.sort([first % (count + 1), second % (count + 1)])
        offsets = np.concatenate(([0], ends))[chosen]
        return count, offsets.tolist(), index.to_places(offsets).tolist()
    count = len(data) - int(index.added[-1])
    places = np.sort([first % (count + 1), second % (count + 1)])
    return count, index.to_bytes(places).tolist(), places.tolist()


def fill_in_middle(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    unit: str = "line",
    share: int = 100,
    suffix_first: int = 50,
    seed: int = 7,
    markers: Markers = Markers(),
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``unit`` is ``line`` or ``character``.  ``share`` per cent of the documents are
    cut; of these, ``suffix_first`` per cent get the form ``spm`` (suffix, prefix,
    middle) and the others ``psm``.  The choice depends on ``seed`` and the key alone,
    so rows that repeat a key are treated alike; a null key counts as an empty one.
    Empty and null texts and those that hold a marker stay as they are, in the form
    ``plain``, with null for both lengths.  An empty table gives an empty one.  Input
    columns named like a new one are replaced.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unknown unit: {unit}")
    marks = [m.encode() for m in (markers.prefix, markers.suffix, markers.middle)]

    def start():
        def transformed(batch: pa.RecordBatch) -> list[pa.Array]:
            counts, forms, before, within, outputs = [], [], [], [], []
            texts = batch.column(text).cast(pa.binary()).to_pylist()
            for name, value in zip(batch.column(key).to_pylist(), texts, strict=True):
                value = value or b""
                first, second, third, fourth = draws(seed, name)
                count, at, places = cuts(np.frombuffer(value, np.uint8), unit, first, second)
                counts.append(count)
                if not value or third % 100 >= share or any(m in value for m in marks):
                    forms.append(PLAIN)
                    before.append(None)
                    within.append(None)
                    outputs.append(value)
                    continue
                prefix, middle, suffix = value[: at[0]], value[at[0] : at[1]], value[at[1] :]
                parts = [marks[0], prefix], [marks[1], suffix]
                reverse = fourth % 100 < suffix_first
                forms.append(SUFFIX_FIRST if reverse else PREFIX_FIRST)
                before.append(places[0])
                within.append(places[1] - places[0])
                outputs.append(b"".join([*parts[reverse], *parts[not reverse], marks[2], middle]))
            whole = pa.int64()
            return [
                pa.array(counts, whole),
                pa.array(forms, pa.string()),
                pa.array(before, whole),
                pa.array(within, whole),
                pa.array(outputs, pa.binary()).view(pa.string()),
            ]

        return transformed

    fields = [
        T.StructField("n", T.LongType()),
        T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()),
        T.StructField("middle_chars", T.LongType()),
        T.StructField("output", T.StringType()),
    ]
    return add_columns(df, fields, start, keep)


def restored(output: str = "output", form: str = "form", markers: Markers = Markers()) -> Column:
    """The text that an example was made from."""
    parts = F.split(F.col(output), markers.pattern, -1)
    return (
        F.when(F.col(form) == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
        .when(F.col(form) == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col(output))
    )
