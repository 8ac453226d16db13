"""Text that repeats elsewhere, word for word, found by a depth-limited radix sort of suffixes.

Only the first ``length`` bytes of a suffix matter: two suffixes that agree on them start the same
window. A sort by most significant digit needs no full order for that. Each pass looks at one more
digit, and suffixes that are alone with theirs leave the sort; groups left after the last digit are
exactly the repeated windows.

To keep suffixes few, those of one neighbourhood go through the passes together. The first digit of a
window is the fingerprint of its anchor, the short string in it with the least hash, so equal windows
have equal anchors and most anchors stand for about a hundred windows. A range of windows leaves as

- unique, if the string that all its windows share occurs once;
- repeated, if the string that they span occurs twice;

else it is cut into smaller ranges for the next pass, down to single windows. A range that shares some
windows with a repeated one is judged against one copy of that, its witness, which stays in the sort.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.batches import by_size, restore, set_aside
from skein.session import RoundTables, table

#: Windows in a range of each pass after the first.
PASSES = (16, 1)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 20
_RANGE = "anchor int, first int, last int, known boolean"
_STATE = {
    "n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string",
    "done": "array<struct<start:int,end:int>>", "open": f"array<struct<{_RANGE}>>",
}


class Fingerprints:
    """64-bit polynomial fingerprints of all substrings of a text."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, text: bytes):
        n = len(text)
        if len(self.powers) <= n:
            size = max(2 * n, 1 << 16)
            for name, base in (("powers", _BASE), ("inverses", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(Fingerprints, name, np.cumprod(steps, dtype=np.uint64))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTES[np.frombuffer(text, np.uint8)] * self.powers[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of the strings from each ``start`` up to its ``end``."""
        return (self.sums[end] - self.sums[start]) * self.inverses[start]


def anchors(text: Fingerprints, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, first, last)``: runs of windows of ``length`` bytes with one anchor, the leftmost
    string of a third of that length with the least hash in the window."""
    k = max(1, length // 3)
    width, windows = length - k + 1, len(text.sums) - length
    found = []
    for low in range(0, windows, _BLOCK):
        n = min(_BLOCK, windows - low)
        at = np.arange(low, low + n + width - 1)
        order = text.of(at, at + k) * _MIX
        order = (order ^ (order >> np.uint64(32))) * _MIX
        order = (order & ~np.uint64(0xFFFFFF)) | np.arange(len(at), dtype=np.uint64)
        # The least of any `width` neighbours is that of a block's end or of the next one's start.
        rows = np.append(order, np.full(-len(order) % width, ~np.uint64(0))).reshape(-1, width)
        left = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
        right = np.minimum.accumulate(rows, axis=1).ravel()[width - 1 : width - 1 + n]
        found.append((np.minimum(left, right) & np.uint64(0xFFFFFF)).astype(np.int64) + low)
    anchor = np.concatenate([*found, np.empty(0, np.int64)])
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]) if len(anchor) else anchor
    return anchor[first], first, np.r_[first[1:], len(anchor)][: len(first)] - 1


def _ranges(text: bytes, open_: list[dict] | None, size: int, length: int) -> tuple[np.ndarray, ...]:
    """``(anchor, first, last, known, shared, spanned)``: ranges of windows, whether they are witnesses, and
    the fingerprints of what they share and span. Without ``open_`` the ranges are those of the anchors; else each open range is cut at
    multiples of ``size`` before its anchor, so that equal texts are cut alike."""
    prints = Fingerprints(text)
    if open_ is None:
        anchor, first, last = anchors(prints, length)
        shared = prints.of(anchor, anchor + max(1, length // 3))
        return anchor, first, last, np.zeros(len(anchor), bool), shared, prints.of(first, last + length)
    anchor, first, last, known = (np.array([r[c] for r in open_], np.int64) for c in ("anchor", "first", "last", "known"))
    cell, top = (anchor - last) // size, (anchor - first) // size
    n = top - cell + 1
    of = np.repeat(np.arange(len(n)), n)
    cell = cell[of] + np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    anchor, high = anchor[of], anchor[of] - cell * size
    end = np.maximum(high - size + 1 + length, 0)
    shared = prints.of(np.minimum(high, end), end)
    first, last = np.maximum(high - size + 1, first[of]), np.minimum(high, last[of])
    return anchor, first, last, known[of] > 0, shared, prints.of(first, last + length)


def _candidates(docs: DataFrame, size: int, length: int) -> DataFrame:
    """Ranges of windows of all documents with their digits; ``doc_id`` and ``check`` name the row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                text = (text.as_py() or "").encode()
                if len(text) < length:
                    continue
                open_ = batch.column("open")[i].as_py() if size else None
                anchor, first, last, known, shared, spanned = _ranges(text, open_, size, length)
                n = len(anchor)
                row = [pa.array([batch.column(c)[i].as_py()] * n, pa.int64()) for c in ("doc_id", "check")]
                places = [pa.array(a.astype(np.int32)) for a in (anchor, first, last)]
                digits = [pa.array(a.view(np.int64)) for a in (shared, spanned)]
                yield pa.RecordBatch.from_arrays([*row, *places, pa.array(known), *digits], names=names)

    names = ["doc_id", "check", "anchor", "first", "last", "known", "shared", "spanned"]
    columns = [F.col("doc_id").cast("long").alias("doc_id"), "check", "text"] + ["open"] * bool(size)
    return docs.select(*columns).mapInArrow(scan, f"doc_id long, check long, {_RANGE}, shared long, spanned long")


def _repeated(ranges: DataFrame, *digits: str) -> DataFrame:
    """The values of the digits that occur more than once, or in a witness, which has copies."""
    counts = ranges.groupBy(*digits).agg(F.count("*").alias("n"), F.max("known").alias("known"))
    return counts.where("n > 1 OR known").select(*digits)


def _unsettled(judged: DataFrame, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ranges to look at again: those that are not repeated as a whole, and a witness for each
    different text that is and that has an anchor in common with them."""
    rest = judged.where("NOT again")
    rivals = judged.where("again").join(cut(rest.select("shared").distinct()), "shared", "left_semi")
    place = F.min(F.struct("doc_id", "check", "anchor", "first", "last")).alias("place")
    witnesses = rivals.groupBy("shared", "spanned").agg(place).select("place.*", F.lit(True).alias("known"))
    return rest.select("doc_id", "check", "anchor", "first", "last", F.lit(False).alias("known")).union(witnesses)


def _removed(text: bytes, done: list[dict], whole_letters: bool) -> list[list[int]]:
    """Maximal runs of removed bytes; with ``whole_letters`` no character is cut."""
    runs: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in done):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    inside = lambda at: at < len(text) and text[at] & 0xC0 == 0x80
    for run in runs if whole_letters else ():
        while inside(run[0]):
            run[0] += 1
        while inside(run[1]):
            run[1] -= 1
    return runs


def _settle(docs: DataFrame, whole_letters: bool) -> DataFrame:
    """Work out the result of every row without open ranges, and cut its text."""
    names = docs.columns

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            columns = {c: batch.column(c).to_pylist() for c in ("text", "done", *_STATE)}
            for i, open_ in enumerate(columns["open"]):
                if open_:
                    continue
                text = (columns["text"][i] or "").encode()
                runs = _removed(text, columns["done"][i], whole_letters)
                cuts = [0, *(at for run in runs for at in run), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                columns["n_bytes"][i], columns["n_removed"][i] = len(text), len(text) - len(kept)
                columns["n_spans"][i], columns["kept_sha256"][i] = len(runs), hashlib.sha256(kept).hexdigest()
                columns["text"][i] = kept.decode(errors="ignore")
            arrays = [pa.array(columns[c], batch.schema.field(c).type) if c in columns else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return docs.mapInArrow(settle, docs.schema)


def remove_repeats(docs: DataFrame, length: int = 400, whole_letters: bool = True) -> DataFrame:
    """``docs`` without the bytes covered by any string of ``length`` bytes that starts anywhere else too,
    in the same or another row; what is repeated is judged on the input, so every copy goes.

    Adds ``n_bytes`` (before), ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256``; own
    columns of these names are replaced, all others stay. With ``whole_letters`` no character is cut. Else bytes are
    removed exactly and the digest is theirs; ``text`` then leaves out letters of which only a part remains.

    A null text counts as empty; an empty or short one keeps all it has. Rows equal in id and text are copies of each
    other, so a long one loses everything. Ids may be null or repeat; an empty table gives no rows.
    """
    passes = (0, *PASSES)
    scratch, rounds = (RoundTables(docs.sparkSession, "repeats", keep=k) for k in (3, len(passes)))
    empty = {c: F.lit(None).cast(kind) for c, kind in _STATE.items()}
    left = set_aside(docs, "doc_id", "text").withColumn("check", F.xxhash64(F.coalesce("text", F.lit("")))).withColumns(empty)
    settled = []
    for size in passes:
        # Keys are written before they are joined, so that Spark can split the rows of a frequent one.
        ranges = scratch.cut(_candidates(left, size, length))
        shared = scratch.cut(ranges.join(scratch.cut(_repeated(ranges, "shared")), "shared", "left_semi"))
        spanned = scratch.cut(_repeated(shared, "shared", "spanned").withColumn("again", F.lit(True)))
        judged = shared.join(spanned, ["shared", "spanned"], "left").withColumn("again", F.col("again").isNotNull())
        judged = scratch.cut(judged)
        done = F.struct(F.col("first").alias("start"), (F.col("last") + length).alias("end"))
        found = judged.where("again AND NOT known").select("doc_id", "check", done.alias("done"), F.lit(None).alias("open"))
        if size != 1:
            open_ = F.struct("anchor", "first", "last", "known")
            found = found.union(_unsettled(judged, scratch.cut).select("doc_id", "check", F.lit(None), open_))
        found = found.groupBy("doc_id", "check").agg(F.collect_list("done").alias("new"), F.collect_list("open").alias("rest"))
        same = left["doc_id"].eqNullSafe(found["doc_id"]) & (left["check"] == found["check"])
        some = lambda c, kind: F.coalesce(c, F.array()).cast(_STATE[kind])
        joined = left.join(found, same, "left").select(
            *[left[c] for c in left.columns if c not in ("done", "open")],
            F.concat(some("done", "done"), some("new", "done")).alias("done"), some("rest", "open").alias("open"),
        )
        after = rounds.cut(_settle(joined, whole_letters))
        settled.append(after.where(F.size("open") == 0))
        left = after.where(F.size("open") > 0)
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return restore(out, docs.columns, ("doc_id", "text"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once; ``n_kept`` counts
    characters, as ``n_chars`` of the documents does."""
    docs = table(spark, data_dir, "documents", ["doc_id", "text"])
    kept = remove_repeats(docs, whole_letters=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", F.length("text").cast("long").alias("n_kept"), "text")
