"""What operators do to rows of text: bounded Arrow batches, and further columns kept out of their way."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text after which a batch is cut; a longer text is a batch of its own.
TEXT_BYTES = 2 << 20


def by_size(batches: Iterator[pa.RecordBatch], column: int | str, most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of the text in ``column``. Spark cuts batches by rows, so that
    thousands of long texts would be worked on at once."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def set_aside(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns ``needed``, as far as ``docs`` has them, and all others in one column ``others``, so that no name
    clashes with those an operator uses. :func:`restore` brings them back."""
    named = [c for c in needed if c in docs.columns]
    others = [F.col(f"`{c}`") for c in docs.columns if c not in named]
    return docs.select(*named, F.struct(*others or [F.lit(0).alias("none")]).alias("others"))


def restore(rows: DataFrame, columns: list[str], needed: tuple[str, ...], *new: str) -> DataFrame:
    """The former ``columns`` of ``rows`` after :func:`set_aside` with ``needed``, and ``new`` ones in place of those that
    have the same name."""
    of = lambda c: F.col(c) if c in needed else F.col("others")[c].alias(c)
    return rows.select(*[of(c) for c in columns if c not in new], *new)
