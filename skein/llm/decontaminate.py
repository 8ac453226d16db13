"""Find benchmark questions in training text, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders. Windows of a template
are looked up by hash among those of the benchmark. Those found in place count only if the names in their
slots map one to one to the benchmark's; numbers and units may differ freely. Word-for-word copies are found
whatever their capitals and punctuation, and whatever stands before them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.batches import by_size
from skein.session import RoundTables, table

#: Words of a template window.
WINDOW = 8
#: Words in a row that make a leak; items of fewer words must appear whole.
LEAK_WORDS = 13
#: Items of fewer words have too little to recognise with other values; they are found word for word only.
LEAST_WORDS = 5
#: Benchmark text that tasks hold at a time. A larger benchmark is searched for in several passes.
BLOCK_CHARS = 16_000_000

#: Words that name a unit when they follow a number.
UNITS = frozenset(
    "% percent mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons pound pounds "
    "ounce ounces ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days "
    "week weeks month months year years cent cents dollar dollars euro euros degree degrees mph kmh".split()
)

_NUMBER = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*%?")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_KEPT_WORDS = 500_000
# Stands between texts that are searched together, about so many characters at a time.
_BREAK, _TOGETHER = "\n", 1_000_000
# Symbols of a template: 0 is a word that no benchmark item has, words follow from 4 on.
_NUM, _UNIT, _NAME, _WORDS = 1, 2, 3, 4
# Flags of a word beside its symbol.
_IS_NUM, _IS_UNIT, _IS_CAPITAL, _IS_MARK = 1 << 32, 1 << 33, 1 << 34, 1 << 35
# Keep the hashes of templates and those of windows compared word for word, values included, apart.
_TEMPLATE, _LITERAL = np.uint64(0), np.uint64(0x5851F42D4C957F2D)


def _bare(word: str) -> str:
    return _EDGES.sub("", word).lower() or word


class Vocabulary(dict):
    """Maps a word as written to its symbol and flags."""

    def __init__(self, grow: bool = True):
        super().__init__()
        self.grow, self.symbols = grow, {}

    def __missing__(self, word: str) -> int:
        core = _EDGES.sub("", word)
        bare = core.lower() or word
        if self.grow:
            self.symbols.setdefault(bare, len(self.symbols) + _WORDS)
        code = self.symbols.get(bare, 0)
        code |= _IS_NUM * bool(_NUMBER.fullmatch(word.strip("()[]\"'.,;:!?"))) | _IS_UNIT * (bare in UNITS)
        code |= _IS_CAPITAL * core[:1].isupper() | _IS_MARK * (not core and word not in ("%", _BREAK))
        if len(self) >= _KEPT_WORDS:
            self.clear()
        self[word] = code
        return code


@dataclass
class Template:
    """A text's words in three readings: as they are (``words``), with placeholders for numbers and units
    (``values``), and with one for every capitalised word too (``names``). ``at`` are their places in the text."""

    at: np.ndarray
    words: np.ndarray
    values: np.ndarray
    names: np.ndarray


def template(words: list[str], vocabulary: Vocabulary) -> Template:
    """The three readings of ``words``, without punctuation that stands alone."""
    code = np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words))
    at = np.flatnonzero((code & _IS_MARK) == 0)
    code = code[at]
    number = (code & _IS_NUM) > 0
    unit = ((code & _IS_UNIT) > 0) & np.r_[False, number[:-1]][: len(code)]
    plain = code & 0xFFFFFFFF
    values = np.select([number, unit], [_NUM, _UNIT], plain)
    return Template(at, plain, values, np.where(((code & _IS_CAPITAL) > 0) & (values != _NUM) & (values != _UNIT), _NAME, values))


def _sums(mask: np.ndarray, n: int) -> np.ndarray:
    """How many of each ``n`` neighbours are set."""
    total = np.r_[0, np.cumsum(mask)]
    return total[n:] - total[:-n]


def window_hashes(symbols: np.ndarray, n: int, where: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows of ``n`` known symbols; only those with a place in ``where``, if given."""
    if len(symbols) < n:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    wanted = _sums(symbols == 0, n) == 0
    at = np.flatnonzero(wanted if where is None else wanted & (_sums(where, n) > 0))
    key = np.zeros(len(at), np.uint64)
    for k in range(n):
        key = (key ^ symbols[at + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return at, key


@dataclass
class Item:
    """A benchmark item. ``needed`` windows make a leak, or ``usable_needed`` of the ``usable`` ones, whose
    words still tell enough when all values are others."""

    words: list[str]
    names: np.ndarray
    fixed: np.ndarray
    usable: set[int]
    needed: int
    usable_needed: int


class Index:
    """Windows of benchmark items. Items of fewer words than a window have one of their own."""

    def __init__(self, items: list[tuple[int, str]]):
        self.vocabulary = Vocabulary()
        self.items: dict[int, Item] = {}
        self.places: dict[int, dict[int, set[tuple[int, int]]]] = defaultdict(lambda: defaultdict(set))
        self.literal: set[int] = set()
        self.marks: list[tuple[int, str]] = []  # items of nothing but punctuation
        for k, (_, text) in enumerate(items):
            words = text.split()
            if len(template(words, self.vocabulary).at):
                self._add(k, words)
            elif words:
                self.marks.append((k, f" {' '.join(words)} "))
        self.hashes = {n: np.array(sorted(p), np.uint64) for n, p in self.places.items()}
        self.vocabulary.clear()
        self.vocabulary.grow = False

    def _add(self, item: int, words: list[str]) -> None:
        t = template(words, self.vocabulary)
        ends = np.array([w[-1] in ".!?:\"" for w in words])
        starts = np.array([i == 0 or ends[t.at[i - 1] : t.at[i]].any() for i in range(len(t.at))])
        words = [_bare(words[i]) for i in t.at]
        n, capital = min(WINDOW, len(words)), t.names == _NAME
        # A capital where a sentence starts is a name's only if the item has that name elsewhere too.
        sure = {words[i] for i in np.flatnonzero(capital & ~starts)}
        fixed = capital & starts & np.array([w not in sure for w in words])
        enough = lambda slots: (_sums(~slots, n) * 2 >= n) & (len(words) >= LEAST_WORDS)
        usable, by_values = enough((t.values < _WORDS) | capital & ~starts), enough(t.values < _WORDS)

        def put(symbols: np.ndarray, firsts: set[int], chosen: np.ndarray, salt: np.uint64) -> None:
            for first in firsts:
                at, keys = window_hashes(np.r_[first, symbols[1:]], n)
                for i, key in zip(at[chosen].tolist(), (keys[chosen] ^ salt).tolist()):
                    self.places[n][key].add((item, i))

        # The first word may be in lower case elsewhere, or a unit if a number stands before it.
        firsts = {int(t.values[0])} | ({_UNIT} if words[0] in UNITS else set())
        put(t.names, firsts | {int(t.names[0])}, usable, _TEMPLATE)
        put(t.values, firsts, by_values, _TEMPLATE)
        put(t.words, {int(t.words[0])}, ~by_values, _LITERAL)
        if not by_values.all():
            self.literal.add(n)
        least = LEAK_WORDS - WINDOW + 1
        chosen = set(np.flatnonzero(usable).tolist())
        self.items[item] = Item(words, capital, fixed, chosen, min(least, len(usable)), min(least, len(chosen)))

    def leaks(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """For each text ``(item, windows)`` of the items found in it."""
        out, held, size = [], [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size > _TOGETHER:
                out += self._search(held)
                held, size = [], 0
        return out + self._search(held)

    def _search(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        words, ends = [], []
        for text in texts:
            words += text.split()
            words.append(_BREAK)
            ends.append(len(words))
        t = template(words, self.vocabulary)
        places: dict[tuple[int, int, int], set[int]] = defaultdict(set)
        readings = [(t.values, None, _TEMPLATE), (t.names, t.names != t.values, _TEMPLATE), (t.words, None, _LITERAL)]
        for n, hashes in self.hashes.items():
            for symbols, where, salt in readings if n in self.literal else readings[:2]:
                at, keys = window_hashes(symbols, n, where)
                keys ^= salt
                near = np.searchsorted(hashes, keys)
                hit = hashes[np.minimum(near, len(hashes) - 1)] == keys
                of = np.searchsorted(ends, t.at[at[hit]], "right")
                for text, i, key in zip(of.tolist(), at[hit].tolist(), keys[hit].tolist()):
                    for k, j in self.places[n][key]:
                        places[text, k, i - j].add(j)
        best: list[dict[int, int]] = [{k: 1 for k, marks in self.marks if marks in f" {' '.join(text.split())} "} for text in texts]
        for (text, k, shift), windows in places.items():
            count = self._matching(self.items[k], words, t.at, shift, windows)
            if count:
                best[text][k] = max(count, best[text].get(k, 0))
        return [sorted(found.items()) for found in best]

    def _matching(self, item: Item, here: list[str], at: np.ndarray, shift: int, windows: set[int]) -> int:
        """How many of ``windows`` match, or 0 if they make no leak: too few, or equal names of the item
        have different ones here, or different names equal ones."""
        if len(windows) < min(item.needed, item.usable_needed or item.needed):
            return 0
        n = min(WINDOW, len(item.words))
        span = lambda starts: {i for j in starts for i in range(j, j + n)}
        found = {i: _bare(here[at[i + shift]]) for i in span(windows) if item.names[i]}
        other = {i for i, word in found.items() if word != item.words[i]}
        whole = lambda starts: len(starts) >= item.needed or 0 < item.usable_needed <= len(starts & item.usable)
        same = {j for j in windows if other.isdisjoint(range(j, j + n))}
        windows = {j for j in windows if not any(item.fixed[i] for i in other.intersection(range(j, j + n)))}
        slots = {(item.words[i], found[i]) for i in span(windows) if i in found}
        if whole(windows) and len({a for a, _ in slots}) == len({b for _, b in slots}) == len(slots):
            return len(windows)
        return len(same) if whole(same) else 0


_INDEXES: dict[int, Index] = {}


def _blocks(benchmark: DataFrame, chars: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in parts of about ``chars`` characters."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = total // chars + 1
    for b in range(count):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == b).collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with a column ``leaks``: for every benchmark item found in the text its ``item_id`` and
    the number of ``windows`` that match in place.

    ``docs`` needs a column ``text`` and may have any others, except that an own ``leaks`` is replaced.
    A null or empty text, or an empty benchmark, gives an empty list; so do null items and
    those without words. Items under ``LEAST_WORDS`` words are found wherever their whole wording stands, be it a
    single common word. Each of several equal items is reported, and each of several equal rows kept.
    """
    spark = docs.sparkSession
    kind = "array<struct<item_id:long,windows:int>>"
    docs = docs.withColumn("leaks", F.array().cast(kind))
    names, at = docs.columns, docs.columns.index("text")
    rounds = RoundTables(spark, "leaks")

    def search(shared) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if shared.value[0] not in _INDEXES:
                _INDEXES.clear()
                _INDEXES[shared.value[0]] = Index(shared.value[1])
            index, items = _INDEXES[shared.value[0]], shared.value[1]
            k = names.index("leaks")
            for batch in by_size(batches, at, 8 << 20):
                leaks = index.leaks([text or "" for text in batch.column(at).to_pylist()])
                found = [
                    before + [{"item_id": items[i][0], "windows": n} for i, n in new]
                    for new, before in zip(leaks, batch.column(k).to_pylist())
                ]
                columns = batch.columns
                columns[k] = pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("windows", pa.int32())])))
                yield pa.RecordBatch.from_arrays(columns, names=names)

        return docs.mapInArrow(scan, docs.schema)

    for number, items in enumerate(_blocks(benchmark, block_chars)):
        if number:
            docs = rounds.cut(docs)
        docs = search(spark.sparkContext.broadcast(((rounds.root, number), items)))
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document: ``doc_id, item_id, windows``."""
    docs = table(spark, data_dir, "documents", ["doc_id", "text"])
    found = find_leaks(docs, table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
