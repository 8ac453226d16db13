"""Packing by power-of-two decomposition.

Each document's ids are cut into pieces whose lengths are powers of two: as many pieces of the
largest length as fit, then one piece for every binary digit of the rest. A piece is a sequence of
its own, so no sequence crosses documents and none needs padding. Training draws each batch from
one bucket of equal lengths.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.batches import by_size
from skein.llm.tokens import word_ids
from skein.session import table

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, bucket int"


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that sum to ``n``, largest first, none above ``longest`` (a power of two)."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_path: str, longest: int = 4096, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """One row per sequence: ``doc_id, start, length, ids_crc32, doc_tokens, bucket[, ids],
    sequence_id, offset``.

    ``start`` is the number of the document's ids before the piece, ``bucket`` the binary logarithm
    of its length, ``sequence_id`` unique, ``offset`` always 0. Rows of a partition are ordered by
    bucket, so that a reader of one bucket skips the row groups of the others.

    A null or empty text is the end id alone. Null ids, repeated rows and further columns are fine:
    every input row is packed by itself. An empty table gives no rows.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(tokenizer_path)
        for batch in by_size(batches, 1):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(ids_of.text(text.as_py() or "") + end)
                total, start = len(ids) // 4, 0
                for n in binary_lengths(total, longest):
                    piece = ids[4 * start : 4 * (start + n)]
                    row = (doc_id, start, n, zlib.crc32(piece), total, n.bit_length() - 1)
                    rows.append((*row, np.frombuffer(piece, "<i4")) if with_ids else row)
                    start += n
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names
                )

    types = [pa.int64()] * 5 + [pa.int32()] + [pa.list_(pa.int32())] * with_ids
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "bucket"] + ["ids"] * with_ids
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES + ", ids array<int>" * with_ids)
    return pieces.sortWithinPartitions("bucket", "doc_id", "start").select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as sequences of power-of-two lengths up to 4096, with a checksum of their ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(table(spark, data_dir, "documents"), path, with_ids=False)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "bucket")
