"""Running Python functions over bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_ROWS = 512
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of bounded size; a single larger row stays whole."""
    rows = batch.num_rows
    step = max(1, min(SLICE_ROWS, int(rows * SLICE_BYTES / max(1, batch.nbytes))))
    for start in range(0, rows, step):
        yield batch.slice(start, step)


def add_columns(
    df: DataFrame,
    fields: list[T.StructField],
    start: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
    keep: list[str] | None = None,
) -> DataFrame:
    """Append columns that a Python function computes from each slice of rows.

    ``start`` runs once per task and returns the function, which maps a record
    batch to one array per field.  ``keep`` names the input columns to return
    (all by default); an input column named like a new one is replaced.
    """
    new = {field.name.lower() for field in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    schema = T.StructType([df.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch):
                columns = [part.column(part.schema.get_field_index(c)) for c in kept]
                yield pa.RecordBatch.from_arrays(columns + compute(part), names=schema.names)

    return df.mapInArrow(run, schema)


def int_lists(parts: list[bytes]) -> pa.ListArray:
    """One list of 32-bit integers for each packed little-endian byte string."""
    import numpy as np

    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) // 4 for p in parts], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), dtype="<i4")))
