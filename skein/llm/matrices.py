"""Packed token-id matrices for training, by best-fit-decreasing packing.

Documents longer than a row are cut into full rows and a rest. Rests and short documents are placed
longest first, each into the row with the least space that still holds it; a segment tree over the
free spaces finds that row. Packing runs inside a task over windows of bounded size, so documents
are neither shuffled nor sorted across the cluster.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import table

#: How the byte-level vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_MATRIX = (
    "n_rows int, width int, n_tokens long, ids binary, cu_seqlens array<int>, resets binary, "
    "doc_ids array<long>, doc_starts array<long>"
)


class FreeSpace:
    """Rows by free space, in a segment tree that tells which spaces have a row. A new, empty row is
    always at hand."""

    def __init__(self, width: int):
        self.width = width
        self.leaves = 1 << width.bit_length()
        self.some = bytearray(2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]
        self.opened = 0
        self._mark(width, 1)

    def _mark(self, space: int, value: int) -> None:
        at = space + self.leaves
        while at and self.some[at] != value:
            self.some[at] = value
            at >>= 1
            value = self.some[2 * at] | self.some[2 * at + 1] if at else 0

    def take(self, n: int) -> tuple[int, int]:
        """Place ``n`` ids; ``(row, offset)``."""
        at = n + self.leaves
        while not self.some[at]:  # the next subtree to the right
            while at & 1:
                at >>= 1
            at += 1
        while at < self.leaves:  # its leftmost space that has a row
            at = 2 * at + (not self.some[2 * at])
        space = at - self.leaves
        if self.rows[space]:
            row = self.rows[space].pop()
        else:
            row, self.opened = self.opened, self.opened + 1
        if not self.rows[space] and space < self.width:
            self._mark(space, 0)
        if space > n:
            self.rows[space - n].append(row)
            self._mark(space - n, 1)
        return row, self.width - space


def best_fit(lengths: list[int], width: int) -> list[tuple[int, int]]:
    """``(row, offset)`` of every length, placed in decreasing order into rows of ``width``."""
    free, out = FreeSpace(width), [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        out[i] = free.take(lengths[i])
    return out


def _matrices(items: list[tuple], width: int, rows: int, pad: int) -> Iterator[tuple]:
    """Pack ``(doc_id, start, ids)`` items and lay them out in matrices of up to ``rows`` rows."""
    placed = sorted(zip(best_fit([len(i[2]) for i in items], width), items), key=lambda p: p[0])
    n_rows = placed[-1][0][0] + 1 if placed else 0
    at = 0
    for first in range(0, n_rows, rows):
        height = min(rows, n_rows - first)
        ids, cuts, owners, starts = np.full(height * width, pad, "<u2"), [0], [], []
        n_tokens = 0
        while at < len(placed) and placed[at][0][0] < first + height:
            (row, offset), (doc_id, start, part) = placed[at]
            low = (row - first) * width + offset
            if low > cuts[-1]:  # the padding of the row before is a segment of its own
                owners.append(None)
                starts.append(None)
                cuts.append(low)
            ids[low : low + len(part)] = part
            owners.append(doc_id)
            starts.append(start)
            cuts.append(low + len(part))
            n_tokens += len(part)
            at += 1
        if cuts[-1] < len(ids):
            owners.append(None)
            starts.append(None)
            cuts.append(len(ids))
        resets = np.zeros(len(ids), np.uint8)
        resets[cuts[:-1]] = 1
        yield height, width, n_tokens, ids.tobytes(), cuts, np.packbits(resets).tobytes(), owners, starts


def unpack(ids: bytes, resets: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The id matrix and the position of every id in its segment, each of ``width`` columns."""
    flat = np.frombuffer(ids, "<u2")
    at = np.arange(len(flat))
    starts = np.where(np.unpackbits(np.frombuffer(resets, np.uint8))[: len(flat)], at, 0)
    return flat.reshape(-1, width), (at - np.maximum.accumulate(starts)).reshape(-1, width)


def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary in the rank file at ``path``."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def id_matrices(
    docs: DataFrame, ranks_path: str, width: int = 4096, rows: int = 64, end_id: int = 50256, window_rows: int = 2048
) -> DataFrame:
    """Whole texts as packed id matrices, one row each.

    ``ids`` is a row-major matrix of little-endian unsigned 16-bit ids, ``n_rows`` x ``width``, padded
    with ``end_id``. ``cu_seqlens`` has the cumulative segment lengths over the flattened matrix, from 0
    to its size; ``doc_ids`` and ``doc_starts`` name each segment's document and the number of its ids
    in earlier segments, both null for padding. ``resets`` has one bit for every id, set where positions
    start again at 0; :func:`unpack` turns it into positions.

    Every document ends in ``end_id``; a null or empty text is that id alone. Rows with null or repeated
    ids are packed like others, further columns are ignored, an empty table gives no rows. A task holds
    the ids of about ``window_rows`` rows at a time, or of its longest document.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks_path)
        names = [c.split()[0] for c in _MATRIX.split(", ")]
        longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
        types = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), ints, pa.binary(), longs, longs]
        items, held = [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            for m in _matrices(items, width, rows, end_id):
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(m, types)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode.encode_to_numpy(text.as_py() or "", disallowed_special=()), end_id).astype("<u2")
                items += [(doc_id, s, ids[s : s + width]) for s in range(0, len(ids), width)]
                held += len(ids)
                if held >= window_rows * width:
                    yield from packed()
                    items, held = [], 0
        yield from packed()

    matrices = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _MATRIX)
    return matrices.select(F.monotonically_increasing_id().alias("matrix_id"), "*")


def document_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed id matrices."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return id_matrices(table(spark, data_dir, "documents"), path)
