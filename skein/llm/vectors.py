"""Near-duplicate embeddings by quantised tile products.

Unit vectors are rounded to 8-bit integers. The length of what rounding took from each bounds the error
of every product exactly (Cauchy-Schwarz), so the integer product of two tiles settles nearly all pairs;
only pairs that the bound leaves open are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.simhash import merge_labels
from skein.operators.graph import connected_components
from skein.session import RoundTables, table

#: Vectors of a tile.
TILE = 4096
#: Rows of a tile that are multiplied at a time, and pairs that are computed again at a time.
STRIP, PAIRS = 512, 1 << 17
#: More than double precision can add to the error of a product of unit vectors.
_SLACK = 1e-6


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(integers, scales, errors)`` of unit row vectors: ``errors`` are the lengths of the rests."""
    scales = np.abs(unit).max(axis=1) / 127
    integers = np.rint(unit / scales[:, None])
    return integers.astype(np.int8), scales, np.linalg.norm(unit - integers * scales[:, None], axis=1)


def _near(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of two matrices of unit vectors whose product is at least ``least``."""
    (a, scale_a, error_a), (b, scale_b, error_b) = quantise(left), quantise(right)
    # Products of 8-bit integers stay exact in single precision up to a thousand dimensions.
    exact = np.float32 if left.shape[1] <= 1000 else np.float64
    b = b.astype(exact).T
    for low in range(0, len(a), STRIP):
        rows = slice(low, low + STRIP)
        product = (a[rows].astype(exact) @ b) * scale_a[rows, None] * scale_b
        bound = error_a[rows, None] + (1 + error_a[rows, None]) * error_b + _SLACK
        x, y = np.nonzero(product >= least - bound)
        sure = product[x, y] >= least + bound[x, y]
        for at in range(0, len(x), PAIRS):
            i, j, known = x[at : at + PAIRS] + low, y[at : at + PAIRS], sure[at : at + PAIRS]
            known[~known] = np.einsum("ij,ij->i", left[i[~known]], right[j[~known]]) >= least
            yield i[known], j[known]


def near_duplicates(vectors: DataFrame, least: float = 0.9, tile: int = TILE) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: vectors (``vec_id, embedding``) linked where their cosine is at
    least ``least``; ``component_id`` is the smallest id reachable over links, ``kept`` marks its row.

    Equal vectors are multiplied once and count as often as they occur. Vectors that are null, empty or zero,
    or hold a null or a non-finite number, link with nothing, nor do vectors of different sizes. A null id
    links with nothing either and stays alone; rows with one id share a component. Further columns are
    ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rounds = RoundTables(spark, "vectors", keep=3)
    all_ = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = all_.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    distinct = rounds.cut(usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))

    tiles = max(1, -(-distinct.count() // tile))
    own = F.pmod(F.xxhash64("embedding"), F.lit(tiles)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    met = distinct.select("*", F.size("embedding").alias("size"), own.alias("tile"), other.alias("other"))
    met = met.withColumns({"a": F.least("tile", "other"), "b": F.greatest("tile", "other")}).drop("other")

    def multiply(met: pa.Table) -> pa.Table:
        ids, copies, at, a, b = (met[c].to_numpy() for c in ("id", "copies", "tile", "a", "b"))
        x = np.stack(met["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
        x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps the squares of very large or small numbers finite
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        left, right = np.flatnonzero(at == a), np.flatnonzero(at == b)
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i, j in _near(x[left], x[right], least):
            i, j = left[i], right[j]
            if a[0] == b[0]:
                i, j = i[i < j], j[i < j]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            merge_labels(label, i, j)
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "root": ids[label[some]]})

    linked = rounds.cut(met.groupBy("size", "a", "b").applyInArrow(multiply, "id long, links long, root long"))
    edges = linked.where("id != root").select(F.col("root").alias("src"), F.col("id").alias("dst"))
    labels = connected_components(distinct.select("id").distinct(), edges)
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.join(labels, "id").join(links, "id", "left").select(
        "embedding", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    found = all_.alias("v").join(
        known.alias("k"), F.expr("v.embedding = k.embedding AND v.vec_id IS NOT NULL"), "left"
    ).select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of near duplicates of every embedding."""
    return near_duplicates(table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
