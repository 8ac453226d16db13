"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Every token points to the token that overlaps it and reaches
farthest to the right. Pointer jumping replaces each pointer by its pointer's pointer until nothing changes:
then all tokens of a component point to its last one, which ends where a token of the other side ends too, and
names the group. Tokens of one group are linked; how many texts link two ids tells which ids correspond.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skein.llm.batches import by_size
from skein.llm.tokens import byte_letters
from skein.session import RoundTables, table

#: Id pairs that make up at least this part of all pairs in texts are looked up in memory: so many at most.
FREQUENT = 500_000

_WIDE = 1 << 12
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Texts of these characters are cut alike by both libraries for byte-level vocabularies; the fast one fails on long white space.
_PLAIN = re.compile("[\t\n\r -~¡-ž‐-‧€]*")
_LONG_SPACE = re.compile(r"\s{1000}")


class BytePairs:
    """A byte-level BPE tokenizer with the bytes of each id; strings of special tokens are plain text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        hidden = {chr(letter): byte for byte, letter in byte_letters().items()}
        self.bytes = [b""] * self.tokenizer.get_vocab_size()
        for entry, i in vocabulary.items():
            if all(ord(c) < 0x180 for c in entry):
                self.bytes[i] = bytes(hidden.get(c, ord(c) & 0xFF) for c in entry)
        self.sizes = np.array([len(b) for b in self.bytes])
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {self.bytes[i]: i for entry, i in vocabulary.items() if entry not in special}
        self.fast = tiktoken.Encoding("byte-pairs", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if _PLAIN.fullmatch(text) and not _LONG_SPACE.search(text):
            return self.fast.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class Pieces:
    """A SentencePiece tokenizer, which puts a space before the text, with the bytes of each id."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece = lambda i: self.model.id_to_piece(i)
        plain = lambda i: piece(i).replace("▁", " ").encode()
        self.bytes = [bytes([int(piece(i)[3:5], 16)]) if self.model.is_byte(i) else plain(i) for i in range(self.model.vocab_size())]
        self.sizes = np.array([len(b) for b in self.bytes])

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


_LOADED: dict[tuple[str, str], tuple[BytePairs, Pieces]] = {}


def _tokenizers(paths: tuple[str, str]) -> tuple[BytePairs, Pieces]:
    """Both tokenizers, loaded once per Python worker."""
    if paths not in _LOADED:
        _LOADED[paths] = BytePairs(paths[0]), Pieces(paths[1])
    return _LOADED[paths]


def groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group, numbered from 0, of every token of two tokenizations, given the byte offsets where tokens end."""
    n = len(ends_a)
    of_a = n + np.searchsorted(ends_b, ends_a)
    of_b = np.searchsorted(ends_a, ends_b)
    last = ends_a[of_b] == ends_b
    pointer = np.concatenate([of_a, np.where(last, n + np.arange(len(ends_b)), of_b)])
    while True:
        farther = pointer[pointer]
        if np.array_equal(farther, pointer):
            break
        pointer = farther
    number = np.cumsum(last) - 1
    return number[pointer[:n] - n], number[pointer[n:] - n]


def _links(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(pair, group, times)`` of linked ids, ``pair`` being ``a * width + b``. In wide groups equal ids count together."""
    in_a, in_b = np.bincount(group_a), np.bincount(group_b)
    start_a, start_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    wide = in_a * in_b > _WIDE
    usual = np.flatnonzero(~wide[group_a])
    times = in_b[group_a[usual]]
    of = np.repeat(usual, times)
    at = start_b[group_a[of]] + np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)
    found = [(a[of] * width + b[at], group_a[of], np.ones(len(of), np.int64))]
    for g in np.flatnonzero(wide):
        ids_a, n_a = np.unique(a[start_a[g] : start_a[g] + in_a[g]], return_counts=True)
        ids_b, n_b = np.unique(b[start_b[g] : start_b[g] + in_b[g]], return_counts=True)
        pairs = np.add.outer(ids_a * width, ids_b).ravel()
        found.append((pairs, np.full(len(pairs), g), np.multiply.outer(n_a, n_b).ravel()))
    return tuple(np.concatenate(c) for c in zip(*found))


@lru_cache(maxsize=4)
def _marks_after(n: int) -> list[str]:
    """Every id below ``n`` as text, followed by each of the marks."""
    return [f"{i}{mark}" for i in range(n) for mark in ",|;"]


def _written(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, text_of: np.ndarray, n_texts: int) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    in_a, in_b = np.bincount(group_a), np.bincount(group_b)
    place_a = np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]
    place_b = np.arange(len(b)) + np.cumsum(in_a)[group_b]
    # Each id is followed by a mark: ',' within a side, '|' after the first side and ';' after a group.
    marks = np.zeros(len(a) + len(b), np.int8)
    marks[place_a[np.cumsum(in_a) - 1]], marks[place_b[np.cumsum(in_b) - 1]] = 1, 2
    ids = np.empty(len(marks), np.int64)
    ids[place_a], ids[place_b] = a, b
    words = list(map(_marks_after(1 << int(max(a.max(), b.max())).bit_length()).__getitem__, (ids * 3 + marks).tolist()))
    ends = np.cumsum(np.bincount(text_of, in_a + in_b, n_texts).astype(np.int64)).tolist()
    return [hashlib.sha256("".join(words[s:e])[:-1].encode()).hexdigest() for s, e in zip([0, *ends], ends)]


def _align(texts: list[str | None], first: BytePairs, second: Pieces) -> list[tuple]:
    """``(n_a, n_b, n_groups, n_links, sha, pairs, times)`` of each text."""
    nothing = (0, 0, 0, 0, "", [], [])
    out, rows, ids = [nothing] * len(texts), [], ([], [])
    for i, text in enumerate(texts):
        if not text:
            continue
        a, b = np.array(first.encode(" " + text), np.int64), second.encode(text)
        whole = f" {text}".encode()
        # Byte pairs spell any text, so that only their length is checked.
        if first.sizes[a].sum() == len(whole) and b"".join(map(second.bytes.__getitem__, b)) == whole:
            rows.append(i)
            ids[0].append(a)
            ids[1].append(np.array(b, np.int64))
    if not rows:
        return out
    n_a, n_b = ([len(x) for x in side] for side in ids)
    a, b = (np.concatenate(side) for side in ids)
    group_a, group_b = groups(np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b]))
    text_of = np.repeat(np.arange(len(rows)), n_a)[np.flatnonzero(np.diff(group_a, prepend=-1))]
    pairs, group, times = _links(a, b, group_a, group_b, len(second.bytes))
    keys, at = np.unique(text_of[group] << 32 | pairs, return_inverse=True)
    times = np.bincount(at, times).astype(np.int64)
    ends = np.searchsorted(keys, np.arange(1, len(rows) + 1) << 32).tolist()
    pairs, n_groups = (keys & 0xFFFFFFFF), np.bincount(text_of).tolist()
    written = _written(a, b, group_a, group_b, text_of, len(rows))
    for k, (i, start, end) in enumerate(zip(rows, [0, *ends], ends)):
        out[i] = (n_a[k], n_b[k], n_groups[k], int(times[start:end].sum()), written[k], pairs[start:end], times[start:end])
    return out


def align(docs: DataFrame, byte_pairs_path: str, pieces_path: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` of every row of ``docs``
    (``doc_id, text``).

    A space and the text are encoded by the byte-level tokenizer (A), the text by the SentencePiece one (B), which
    adds the space. Tokens between two offsets at which tokens of both end form a group, and all A and B tokens of a
    group are linked. A pair of ids counts once per row that links them; ``count_sum`` adds up the counts of all
    links, and ``n_best`` counts links whose pair is the most frequent of its A id, ties included. ``groups_sha256``
    is the digest of all groups in order, written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a tokenizer does not keep byte for byte, have no tokens: zeros and ''. Null
    and repeated ids and further columns are fine; every row counts by itself. An empty table gives no rows.
    """
    rounds = RoundTables(docs.sparkSession, "alignment", keep=4)
    paths = byte_pairs_path, pieces_path
    width = sentencepiece.SentencePieceProcessor(model_file=pieces_path).vocab_size()
    kinds = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _tokenizers(paths)
        for batch in by_size(batches, 1):
            rows = _align(batch.column(1).to_pylist(), first, second)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], names=names)

    kind = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, kind)
    rows = rounds.cut(rows.withColumn("row", F.monotonically_increasing_id()))
    counts = rounds.cut(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")))
    # The most frequent count of each A id: at most one row for each entry of the vocabulary.
    best = {r["a"]: r["n"] for r in counts.groupBy(F.expr(f"pair div {width}").alias("a")).agg(F.max("n").alias("n")).collect()}
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = counts.where(F.col("n") * FREQUENT >= total).orderBy("pair").toArrow()
    top = np.zeros(max(best, default=0) + 1, np.int64)
    top[[*best]] = [*best.values()]
    known = docs.sparkSession.sparkContext.broadcast((frequent.column("pair").to_numpy(), frequent.column("n").to_numpy(), top))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, top = known.value
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            of = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("pairs").offsets.to_numpy()))
            at = np.minimum(np.searchsorted(keys, pairs), max(0, len(keys) - 1))
            found = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
            n_found = np.where(found, n[at], 0) if len(keys) else np.zeros(len(pairs), np.int64)
            add = lambda values: pa.array(np.bincount(of, values, batch.num_rows).astype(np.int64))
            sums = [add(times * n_found), add(times * (found & (n_found == top[pairs // width])))]
            ends = np.cumsum(np.bincount(of[~found], minlength=batch.num_rows))
            rare = [pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), pa.array(c[~found])) for c in (pairs, times)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *sums, *rare], names=["row", "sum", "best", "pairs", "times"])

    looked = rows.select("row", "pairs", "times").mapInArrow(look_up, "row long, sum long, best long, pairs array<long>, times array<long>")
    looked = rounds.cut(looked)
    rare = looked.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    tops = docs.sparkSession.createDataFrame(list(best.items()), "a long, top long")
    rare = rare.join(counts.withColumnRenamed("pair", "pairs"), "pairs").join(F.broadcast(tops), F.expr(f"pairs div {width} = a"))
    rare = rare.groupBy("row").agg(F.sum(F.col("times") * F.col("n")).alias("more"), F.sum(F.when(F.col("n") == F.col("top"), F.col("times"))).alias("more_best"))
    zero = F.lit(0).cast("long")
    joined = rows.drop("pairs", "times").join(looked.drop("pairs", "times"), "row").join(rare, "row", "left")
    return joined.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("best") + F.coalesce("more_best", zero)).alias("n_best"),
        (F.col("sum") + F.coalesce("more", zero)).alias("count_sum"), "groups_sha256",
    )


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents under both public tokenizers in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = table(spark, data_dir, "documents", ["doc_id", "text"])
    return align(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
