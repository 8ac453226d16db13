"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Distinct fingerprints that differ in few bits agree on most of their bit blocks, so they meet in at
least one shard, a group of fingerprints with the same values of some blocks. In each shard a BK-tree
holds every fingerprint below an edge keyed by its Hamming distance to the parent; a search follows
only the edges within the radius (triangle inequality).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.graph import connected_components
from skein.session import RoundTables, shuffle_partitions, table

#: A shard with more fingerprints is dealt to several tasks, two parts of it at a time.
SHARD_SIZE = 20_000
#: Pairs of a query and a tree node that a search holds at a time.
FRONTIER = 1 << 20


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash over XXH64 of all word shingles; 0 without words. A-Z are lower-cased, words
    end at ASCII white space; a text of fewer words is one shingle."""
    words = text.encode().lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), seed) for r in rows), np.uint64)
    ones = np.zeros(64, np.uint64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp``: the SimHash of every row's whole text, null taken as empty, as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, fp long")


class Forest:
    """BK-trees over fingerprints, one for each run of equal ``shard`` values."""

    def __init__(self, fps: np.ndarray, shard: np.ndarray):
        self.fps = fps
        first = np.r_[True, shard[1:] != shard[:-1]]
        self.root = np.flatnonzero(first)[np.cumsum(first) - 1]
        rest, at = np.flatnonzero(~first), self.root[~first]
        keys, nodes = [], []
        while len(rest):  # each pass gives every node its children and hands the others down to them
            key = at * 65 + np.bitwise_count(fps[rest] ^ fps[at])
            order = np.argsort(key, kind="stable")
            rest, key = rest[order], key[order]
            new = np.r_[True, key[1:] != key[:-1]]
            keys.append(key[new])
            nodes.append(rest[new])
            rest, at = rest[~new], rest[new][np.cumsum(new) - 1][~new]
        self.keys = np.concatenate([*keys, np.empty(0, np.int64)])
        self.nodes = np.concatenate([*nodes, np.empty(0, np.int64)])
        order = np.argsort(self.keys)
        self.keys, self.nodes = self.keys[order], self.nodes[order]

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of members of one tree, each once, that differ in at most ``radius`` bits."""
        todo = [(np.arange(len(self.fps)), self.root)]
        while todo:
            query, node = todo.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                todo += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            apart = np.bitwise_count(self.fps[query] ^ self.fps[node]).astype(np.int64)
            hit = (apart <= radius) & (node < query)
            yield query[hit], node[hit]
            low = np.searchsorted(self.keys, node * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.keys, node * 65 + np.minimum(apart + radius, 64), "right")
            n = high - low
            if n.sum():
                within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                todo.append((np.repeat(query, n), self.nodes[np.repeat(low, n) + within]))


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the ends of every link ``a[i] - b[i]`` one label, in place. ``label`` points each member
    to the smallest member known to be connected to it."""
    while len(a):
        x, y = label[a], label[b]
        open_ = x != y
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def _shards(fps: DataFrame, radius: int) -> DataFrame:
    """``shard, fp``: every fingerprint once for each choice of bit blocks. The 64 bits are cut into
    ``radius + 2`` blocks; ``radius`` differing bits leave two of them alike."""
    count = radius + 2
    cuts = [64 * i // count for i in range(count + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = [F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(signed(masks[a] | masks[b]))))
            for i, (a, b) in enumerate(combinations(range(count), 2))]
    return fps.select("fp", F.explode(F.array(*keys)).alias("shard"))


def _split_large(shards: DataFrame, size: int) -> DataFrame:
    """Deal shards of more than ``size`` fingerprints out as pairs of parts: any two fingerprints
    still meet, and no group holds more than about twice ``size``."""
    large = shards.groupBy("shard").count().where(F.col("count") > size)
    parts = F.ceil(F.col("count") / size).cast("int")
    dealt = shards.join(large.select("shard", parts.alias("parts")), "shard", "left")
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    meets = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64("shard", F.least(part, other), F.greatest(part, other))
    )
    return dealt.select("fp", F.explode(F.when(F.col("parts").isNull(), F.array("shard")).otherwise(meets)).alias("shard"))


def _complete_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(shard, fp)`` arrays of sorted batches, cut so that no shard spans two of them."""
    shard, fp = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        shard = np.concatenate([shard, batch.column("shard").to_numpy()])
        fp = np.concatenate([fp, batch.column("fp").to_numpy()])
        if len(shard):
            cut = np.searchsorted(shard, shard[-1])
            yield shard[:cut], fp[:cut]
            shard, fp = shard[cut:], fp[cut:]
    yield shard, fp


def links(fps: DataFrame, radius: int = 3, shard_size: int = SHARD_SIZE) -> DataFrame:
    """``src, dst``: fingerprints of the distinct column ``fp`` that connect all those within
    ``radius`` bits of each other; at most one row less than members from each shard."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, fp in _complete_runs(batches):
            same = shard[1:] == shard[:-1]
            grouped = np.r_[False, same] | np.r_[same, False] if len(shard) else np.empty(0, bool)
            shard, fp = shard[grouped], fp[grouped]
            if not len(fp):
                continue
            label = np.arange(len(fp))
            for a, b in Forest(fp.view(np.uint64), shard).near(radius):
                merge_labels(label, a, b)
            tied = np.flatnonzero(label != np.arange(len(fp)))
            yield pa.RecordBatch.from_arrays([pa.array(fp[label[tied]]), pa.array(fp[tied])], names=["src", "dst"])

    dealt = _split_large(_shards(fps, radius), shard_size)
    parts = shuffle_partitions(fps.sparkSession)
    return dealt.repartition(parts, "shard").sortWithinPartitions("shard", "fp").mapInArrow(search, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, shard_size: int = SHARD_SIZE) -> DataFrame:
    """``doc_id, fp, component_id``: documents linked through fingerprints that differ in at most
    ``radius`` bits, directly or over others, share the smallest id among them.

    Texts without words have fingerprint 0 and link like any other. Rows with one id count as one
    document. A null id never names a component: alone it stays null. Further columns are ignored;
    an empty table gives no rows.
    """
    spark = docs.sparkSession
    rounds = RoundTables(spark, "simhash", keep=3)
    fps = rounds.cut(fingerprints(docs, shingle_words))
    nodes = rounds.cut(fps.groupBy("fp").agg(F.min("doc_id").alias("id")))
    found = rounds.cut(links(nodes.select("fp"), radius, shard_size))
    ends = found.join(nodes.select(F.col("fp").alias("src"), F.col("id").alias("a")), "src")
    ends = ends.join(nodes.select(F.col("fp").alias("dst"), F.col("id").alias("b")), "dst")
    named = nodes.where(F.col("id").isNotNull())
    labels = connected_components(named.select("id").distinct(), ends.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    of_fp = nodes.join(labels, "id", "left").select("fp", F.col("component").alias("component_id"))
    return fps.join(of_fp, "fp").select("doc_id", "fp", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    groups = near_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
