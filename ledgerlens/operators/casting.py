"""Typing raw text columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cast_columns(
    df: DataFrame,
    types: Mapping[str, str],
    renames: Mapping[str, str] | None = None,
    strict: bool = True,
) -> DataFrame:
    """Cast columns to the given types and rename others (for instance a
    column named after a reserved word).

    ``strict`` casts fail the job on a malformed value, so bad input is never
    silently turned into NULL; with ``strict=False`` such values become NULL
    (``try_cast``) and can be quarantined by comparing with the raw column.
    Columns not mentioned are kept as they are.
    """
    renames = dict(renames or {})
    out = []
    for name in df.columns:
        col = F.col(f"`{name}`")
        if name in types:
            col = col.cast(types[name]) if strict else col.try_cast(types[name])
        out.append(col.alias(renames.get(name, name)))
    return df.select(*out)
