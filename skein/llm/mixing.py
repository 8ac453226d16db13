"""Probability of texts under a context-mixing model of their words.

A word is written in bits by a Huffman code, and each bit is predicted from what stands before the word. Every
predictor looks up how often the bit was 1 after the same hashed context in the training documents. A logistic
mixer adds the predictors' log odds with weights gated by how much is known of the contexts, and an adaptive
table corrects the result by how often it was right. Weights and table learn online from all training documents.

The counts grow with the corpus. They are sharded by the word before, so that a shard has all that is known of its
contexts: every word of every document travels to the shard of its context and is predicted there.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.batches import by_size
from skein.session import RoundTables, shuffles_freed, table

#: Tokens that make up at least this part of the training tokens have a code of their own: so many at most.
FREQUENT = 100_000
#: All others share so many codes by their hash, and are told apart by their counts.
RARE_CODES = 4096
#: The most frequent tokens, whose latest occurrences before a word show its language and style.
COMMON = 63
#: Tokens in a shard, and the binary logarithm of its slots for the contexts of one kind.
SHARD_TOKENS, SLOT_BITS = 400_000, 21

_CONTEXTS, _GATES, _LEVELS = 3, 16, 64
_CHUNK, _BLOCK, _RATE = 1 << 15, 1 << 14, 0.2
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Code:
    """A Huffman code: the inner nodes and bits on the way to each symbol."""

    def __init__(self, weights: list[float]):
        n = len(weights)
        heap = [(w, i) for i, w in enumerate(weights)]
        heapq.heapify(heap)
        parent, side = np.zeros(2 * n, np.int64), np.zeros(2 * n, np.uint8)
        for node in range(n, 2 * n - 1):
            (a, low), (b, high) = heapq.heappop(heap), heapq.heappop(heap)
            parent[low] = parent[high] = node
            side[high] = 1
            heapq.heappush(heap, (a + b, node))
        symbol, at, steps = np.arange(n), np.arange(n), []
        while len(symbol := symbol[(inner := at != 2 * n - 2)]):
            at = at[inner]
            steps.append((symbol, parent[at], side[at]))
            at = parent[at]
        symbol, nodes, bits = (np.concatenate(c) for c in zip(*steps)) if steps else (np.zeros(0, np.int64),) * 3
        order = np.argsort(symbol, kind="stable")
        self.size = np.bincount(symbol, minlength=n)
        self.start = np.cumsum(self.size) - self.size
        self.nodes, self.bits = nodes[order].astype(np.uint64), bits[order].astype(bool)

    def steps(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(place, node, bit)`` of every coded bit; ``place`` is the symbol's in ``symbols``."""
        n = self.size[symbols]
        at = np.repeat(self.start[symbols] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(np.arange(len(symbols)), n), self.nodes[at], self.bits[at]


class Vocabulary:
    """Numbers, codes and shares of tokens, which are named by their 64-bit hash.

    Frequent tokens are numbered by falling count, then come the codes that rare ones share, and a mark for the place
    before a text."""

    def __init__(self, frequent: dict[int, int], rare: dict[int, tuple[int, int]], tokens: int):
        ranked = sorted(frequent, key=lambda k: (-frequent[k], k))
        self.size, self.counts = len(ranked), np.array([frequent[k] for k in ranked], np.int64)
        order = np.argsort(np.array(ranked, np.int64))
        self.keys, self.numbers = np.array(ranked, np.int64)[order], order
        total = np.full(RARE_CODES, 0.5)
        for code, (n, types) in rare.items():
            total[code] += n + 0.5 * types
        self.rare_logs = np.log10(total)
        self.code, self.start = Code([*self.counts.tolist(), *total.tolist()]), self.size + RARE_CODES
        self.shares = np.concatenate([self.counts, total, [self.counts.max(initial=0)]]) / max(1, tokens)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of ``keys``; those from ``size`` on are shared by rare tokens."""
        rare = self.size + (keys.view(np.uint64) >> np.uint64(52)).astype(np.int64)
        if not self.size:
            return rare
        at = np.minimum(np.searchsorted(self.keys, keys), self.size - 1)
        return np.where(self.keys[at] == keys, self.numbers[at], rare)


def _tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _mix(*parts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of several numbers."""
    out = np.zeros(1, np.uint64)
    for part in parts:
        out = (out ^ part.astype(np.uint64)) * _ODD
        out = out ^ (out >> np.uint64(29))
    return out


def _events(symbols: np.ndarray, starts: np.ndarray, salt: np.ndarray, words: Vocabulary, shards: int) -> tuple[np.ndarray, ...]:
    """``(shard, one, two, common)`` of every token: its shard, the last word, the one before and the last two common
    words, as numbers; ``starts`` is where each token's document begins.

    The last word decides on the shard. A frequent one has several shards, by the word before that, and a frequent
    pair several by ``salt``, so that no context fills a shard."""
    place = np.arange(len(symbols))
    before = lambda values, n, default: np.where(place - n >= starts, values[np.maximum(place - n, 0)], default)
    one, two = before(symbols, 1, words.start), before(symbols, 2, words.start)
    mark = np.where(symbols < COMMON, symbols + 1, 0)
    latest = before(np.maximum.accumulate(np.where(mark > 0, place, -1)), 1, -1)
    first = np.where(latest >= starts, mark[latest], 0)
    second = np.where(latest >= starts, first[latest], 0)
    spread = np.ceil(words.shares * shards + 1e-9).clip(1).astype(np.uint64)
    of_one, of_two = spread[one], spread[two]
    shard = _mix(one, _mix(two) % of_one, salt.astype(np.uint64) % np.minimum(of_one, of_two)) % np.uint64(shards)
    return shard.astype(np.int64), one, two, first * 64 + second


def _pack(values: np.ndarray) -> bytes:
    """Small numbers in few bytes: their bytes by place, compressed."""
    planes = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<i8").ravel()


def _odds(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Log odds of a 1 by the counts of each context."""
    return np.log((ones + np.float32(0.1)) / (zeros + np.float32(0.1)))


def _gate(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """The set of weights for bits, by how often the last word and the last two were seen."""
    seen = ones[-2:] + zeros[-2:]
    one, two = (seen >= 1).astype(np.int64) + (seen >= 2) + (seen >= 4)
    return one * 4 + two


class Mixer:
    """What one shard knows: the counts of its contexts, gated weights and the correction table."""

    def __init__(self, code: Code):
        self.code = code
        # How often the bit was 0 and 1, side by side: pairs are fetched as one complex number.
        self.counts = np.zeros((_CONTEXTS, 2 << SLOT_BITS), np.float32)
        self.weights = np.full((_CONTEXTS, _GATES), 0.3, np.float32)
        self.seen = np.full(_LEVELS, 50.0)
        self.right = self.seen / (1 + np.exp(-(np.arange(_LEVELS) + 0.5 - _LEVELS / 2) / 4))

    def _slots(self, symbols: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """``contexts`` holds a 32-bit hash of every context of each token."""
        place, node, bit = self.code.steps(symbols)
        step, shift = node.astype(np.uint32) * np.uint32(0x9E3779B1), np.uint32(32 - SLOT_BITS)
        return place, bit, [((c[place] ^ step) * np.uint32(0xC2B2AE35) >> shift).astype(np.int64) for c in contexts]

    def count(self, symbols: np.ndarray, contexts: np.ndarray, times: np.ndarray) -> None:
        """Count the bits of tokens that occur so many ``times``."""
        place, bit, slots = self._slots(symbols, contexts)
        times = times[place].astype(np.float32)
        for counts, slot in zip(self.counts, slots):
            np.add.at(counts, slot * 2 + bit, times)

    def bits(self, symbols: np.ndarray, contexts: np.ndarray, training: np.ndarray) -> np.ndarray:
        """Bits that each token takes. Those in ``training`` are predicted as if they had not been counted, and learnt
        from afterwards."""
        place, bit, slots = self._slots(symbols, contexts)
        found = [c.view(np.complex64).take(s) for c, s in zip(self.counts, slots)]
        own = training[place]
        zeros = np.maximum(np.stack([f.real for f in found]) - (own & ~bit), np.float32(0))
        ones = np.maximum(np.stack([f.imag for f in found]) - (own & bit), np.float32(0))
        x, gate = _odds(ones, zeros), _gate(ones, zeros)
        total = np.empty(len(bit), np.float32)
        for at in range(0, len(bit), _BLOCK):
            block = slice(at, at + _BLOCK)
            total[block] = self._block(x[:, block], gate[block], bit[block], own[block])
        return np.bincount(place, total, len(symbols))

    def _block(self, x: np.ndarray, gate: np.ndarray, bit: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Bits that some coded bits take; what is ``own`` then corrects weights and table."""
        mixed = np.clip((self.weights.take(gate, axis=1) * x).sum(axis=0), -15, 15)
        p = 1 / (1 + np.exp(-mixed))
        level = np.clip(mixed * 4 + _LEVELS / 2, 0, _LEVELS - 1).astype(np.int64)
        final = np.clip((p + (self.right / self.seen).astype(np.float32)[level]) / 2, np.float32(1e-6), np.float32(1 - 1e-6))
        missed = (bit - p) * own
        energy = np.bincount(gate, own * p * (1 - p) * (x * x).sum(axis=0), _GATES) + 10
        for weights, opinion in zip(self.weights, x):
            weights += _RATE * np.bincount(gate, missed * opinion, _GATES) / energy
        self.seen += np.bincount(level, own, _LEVELS)
        self.right += np.bincount(level, own & bit, _LEVELS)
        return -np.log2(np.where(bit, final, 1 - final))


def _shard_bits(code: Code, symbols: np.ndarray, one: np.ndarray, two: np.ndarray, common: np.ndarray, training: np.ndarray) -> np.ndarray:
    """Bits that each token of a shard takes. Equal tokens in equal contexts are worked on once, in the order of a hash, so
    that the order in which they come changes nothing."""
    _, first, same = np.unique(_mix(symbols, one, two, common, training), return_index=True, return_inverse=True)
    symbols, training, times = symbols[first], training[first] > 0, np.bincount(same)
    kinds = (common[first],), (one[first],), (one[first], two[first])
    contexts = np.stack([(_mix(np.full(1, i), *k) >> np.uint64(32)).astype(np.uint32) for i, k in enumerate(kinds)])
    mixer, counted = Mixer(code), np.flatnonzero(training)
    for at in range(0, len(counted), 4 * _CHUNK):
        c = counted[at : at + 4 * _CHUNK]
        mixer.count(symbols[c], contexts[:, c], times[c])
    chunks = [slice(at, at + _CHUNK) for at in range(0, len(first), _CHUNK)]
    run = lambda c: mixer.bits(symbols[c], contexts[:, c], training[c])
    run(chunks[0])  # the weights start from what this teaches
    return np.concatenate([run(c) for c in chunks])[same]


def _token_counts(training: DataFrame) -> DataFrame:
    """``token, n``: the count of every token, named by its 64-bit hash. Each document has one end,
    whose name is the hash of no bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 0, 8 << 20):
            found: Counter = Counter()
            for text in batch.column(0):
                found.update(_tokens(text.as_py()))
            found[b""] = batch.num_rows
            keys = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(list(found.values()), pa.int64())], names=["token", "n"])

    return training.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(keys, at, n)``: the hashes of the different tokens, the place of each token of all texts among them, and the
    number of tokens in each text. A text ends with an empty token; a null one has nothing else."""
    empty, space = (pa.scalar(c, texts.type) for c in ("", " "))
    split = pc.ascii_split_whitespace(pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space, null_handling="replace"))
    n = split.value_lengths().to_numpy()
    ends, split = np.cumsum(n), split.flatten()
    # White space before a text's first word and after its last one leaves empty tokens, of which the last is the end.
    kept = pc.binary_length(split).to_numpy() > 0
    kept[ends - 1] = True
    split = split.dictionary_encode()
    different = split.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    keys = np.fromiter(map(xxhash.xxh64_intdigest, different), np.uint64, len(different)).view(np.int64)
    return keys, split.indices.to_numpy()[kept], np.add.reduceat(kept, ends - n, dtype=np.int64)


def _model_bits(docs: DataFrame, words, shards: int) -> DataFrame:
    """``row, bits`` of all ``docs`` (``row, held_out, text``).

    The tokens of a batch of texts travel to each shard as one packed piece, and their bits come back as one."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", 4 << 20):
            keys, at, n = _keys(batch.column("text"))
            starts = np.repeat(np.cumsum(n) - n, n)
            row = np.repeat(batch.column("row").to_numpy(), n)
            symbols = words.value.find(keys)[at]
            shard, *contexts = _events(symbols, starts, _mix(row, np.arange(len(at)) >> 12), words.value, shards)
            training = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), n)
            order = np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable")
            columns = [c[order] for c in (row, symbols, *contexts, training)]
            used, first = np.unique(shard[order], return_index=True)
            ends = [*first[1:].tolist(), len(order)]
            parts = [[_pack(np.diff(columns[0][a:b], prepend=0)), *(_pack(c[a:b]) for c in columns[1:])] for a, b in zip(first.tolist(), ends)]
            arrays = [pa.array(used), pa.array(np.full(len(used), row[0])), pa.array(np.diff([*first, len(order)]))]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(parts, pa.list_(pa.binary()))], names=["shard", "batch", "n", "parts"])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = words.value.code
        for _, shard in _grouped(batches):
            batch, sizes, held = [], [], []
            for _, of, n, parts in shard:
                steps, *columns = (_unpack(p, n) for p in parts)
                batch.append(of)
                sizes.append(n)
                held.append((np.cumsum(steps), *columns))
            rows, *columns = (np.concatenate(c) for c in zip(*held))
            del held
            bits = _shard_bits(code, *columns)
            # A piece has the tokens of a row side by side.
            first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
            rows, bits = rows[first], np.add.reduceat(bits, first)
            ends = np.searchsorted(first, np.cumsum([0, *sizes])).tolist()
            parts = [[_pack(np.diff(rows[a:b], prepend=0)), _pack(bits[a:b].view(np.int64))] for a, b in zip(ends, ends[1:])]
            arrays = [pa.array(batch, pa.int64()), pa.array(np.diff(ends)), pa.array(parts, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["batch", "n", "parts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, batch in _grouped(batches):
            held = [(np.cumsum(_unpack(steps, n)), _unpack(bits, n).view(np.float64)) for _, n, (steps, bits) in batch]
            rows, bits = (np.concatenate(c) for c in zip(*held))
            found, at = np.unique(rows, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(at, bits))], names=["row", "bits"])

    dealt = docs.select("row", "held_out", "text").mapInArrow(deal, "shard long, batch long, n long, parts array<binary>")
    # As many partitions as shards, so that a task has few of them however many there are.
    dealt = dealt.repartition(shards, "shard").sortWithinPartitions("shard")
    coded = dealt.mapInArrow(predict, "batch long, n long, parts array<binary>")
    return coded.repartition("batch").sortWithinPartitions("batch").mapInArrow(add_up, "row long, bits double")


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """The rows of ``batches`` by their first column, in which they are sorted."""
    return groupby((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), itemgetter(0))


def score_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte`` of every row.

    The model learns from documents whose id, as text, has a CRC-32 that leaves another rest than 1 by 5;
    those with rest 1 are held out. Texts are lower-cased (A-Z) and taken as words and one end; both scores
    are decimal logarithms of their probability. ``base_score`` is that of single tokens with half a count
    added to each; ``score`` and ``bits_per_byte`` are the mixing model's. In both, words that the training
    documents lack are told apart no further than by their counts and codes.

    A null or empty text is an end. A null id is not held out. Equal rows get equal scores up to rounding, and further
    columns are ignored; an empty table gives no rows.
    """
    with shuffles_freed(docs.sparkSession):
        return _scores(docs)


def _scores(docs: DataFrame) -> DataFrame:
    # The copy of the texts is the oldest table and goes when the bits are written.
    rounds = RoundTables(docs.sparkSession, "text-scores", keep=3)
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
    docs = rounds.cut(docs.withColumn("row", F.monotonically_increasing_id()))
    counts = rounds.cut(_token_counts(docs.where("NOT held_out")))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("types")).first()
    often = F.col("n") * FREQUENT >= totals["tokens"]
    frequent = {r["token"]: r["n"] for r in counts.where(often).collect()}
    by_code = counts.where(~often).groupBy(F.shiftrightunsigned("token", 52).alias("code")).agg(F.sum("n").alias("n"), F.count("*").alias("types"))
    rare = {r["code"]: (r["n"], r["types"]) for r in by_code.collect()}
    words = docs.sparkSession.sparkContext.broadcast(Vocabulary(frequent, rare, totals["tokens"]))
    names = ["row", "doc_id", "held_out", "n_tokens", "known", "logs", "rare_logs", "n_bytes", "rare"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = words.value
        logs, rare_logs = np.log10(known.counts + 0.5), known.rare_logs
        logs, rare_logs = np.r_[logs, 0 * rare_logs], np.r_[0 * logs, rare_logs]
        for batch in by_size(batches, "text", 4 << 20):
            keys, at, n = _keys(batch.column("text"))
            symbols, of = known.find(keys)[at], np.repeat(np.arange(len(n)), n)
            rare = symbols >= known.size
            sums = [np.bincount(of, v, len(n)) for v in (~rare, logs[symbols], rare_logs[symbols])]
            ends = np.r_[0, np.cumsum(np.bincount(of[rare], minlength=len(n)))].astype(np.int32)
            size = pc.add(pc.fill_null(pc.binary_length(batch.column("text")), 0), 1).cast(pa.int64())
            columns = [pa.array(n), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]), size]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[at[rare]]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:3]), *columns, lists], names=names)

    kind = "row long, doc_id long, held_out boolean, n_tokens long, known long, logs double, rare_logs double, n_bytes long, rare array<long>"
    scored = rounds.cut(docs.mapInArrow(look_up, kind))
    shards = int(scored.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]) // SHARD_TOKENS + 1
    bits = rounds.cut(_model_bits(docs, words, shards))
    rare = scored.select("row", F.explode("rare").alias("token")).join(counts, "token", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs"))
    part = float(np.log10(totals["tokens"] + 0.5 * (totals["types"] + 1)))
    zero = F.lit(0)
    more_logs = F.coalesce("more_logs", zero)
    score = more_logs - F.col("rare_logs") - F.col("bits") * float(np.log10(2))
    return scored.drop("rare").join(bits, "row").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", zero)).alias("n_known"),
        F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        (F.col("logs") + more_logs - F.col("n_tokens") * part).alias("base_score"), score.alias("score"),
        (-score / float(np.log10(2)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document."""
    return score_texts(table(spark, data_dir, "documents", ["doc_id", "text"]))
