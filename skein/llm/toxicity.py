"""Toxicity of texts by a weighted lexicon.

Texts are folded first: case, letters of other scripts that look Latin, and digits or signs that stand for
letters. One Aho-Corasick automaton then finds all lexicon words, and phrases that are harmless although they
hold one. The weights found, normalised by the length of the text, give the score. Words, phrases and the scale
of the score are learnt from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import RoundTables, table

#: The lexicon is fitted on about so many labelled texts of each kind, chosen by a hash of their id.
TRAINING_DOCS = 4000
#: So many words and word stems that tell toxic texts best are considered for the lexicon.
CANDIDATES = 3000
#: Lengths of the stems, which stand for all words that begin with them.
STEMS = range(3, 9)
#: An entry joins the lexicon only if chance would hardly give such counts: its log-likelihood ratio.
LEAST_EVIDENCE = 15.0
#: Weight of a text that has a lexicon word, when more are looked for.
KNOWN_SHARE = 0.2
#: A phrase around a lexicon word is harmless from so many clean texts on, if they are this share of its texts.
LEAST_CLEAN, CLEAN_SHARE = 3, 0.8
#: Short texts are judged as if they had so many more words.
PRIOR_WORDS = 20
#: From this score on a text is called toxic.
TOXIC_SCORE = 0.3

# Cyrillic, Greek and other letters that look like Latin ones, then digits and signs that stand for letters.
_LIKE = dict(
    zip("авеіјкмнорстухѕԁһ" "αβεηικνορτυχ" "ıɡ" "013457@$", "abeijkmhopctyxsdh" "abenikvoptux" "ig" "oieastas", strict=True)
)
_SIGNS = re.compile(r"[@$]+(?![^\W_])")


class _Letters(dict):
    """Translation table of :func:`fold`: what is neither a letter nor a digit becomes a space."""

    def __missing__(self, code: int) -> str:
        letter = chr(code - 0xFEE0 if 0xFF01 <= code <= 0xFF5E else code).lower()  # full-width letters are ASCII moved up
        self[code] = value = _LIKE.get(letter, letter if letter.isalnum() else " ")
        return value


_TABLE = _Letters()


def fold(text: str) -> str:
    """``text`` in lower-case Latin letters and spaces as far as can be: ``You 1D10T!`` is ``you idiot ``. Signs that
    end a word do not stand for letters."""
    if "$" in text or "@" in text:
        text = _SIGNS.sub(" ", text)
    return text.lower().translate(_TABLE)


def entries(word: str) -> list[str]:
    """The lexicon entries that match a folded word: itself and its stems, written ``stem*``."""
    return [word, *(f"{word[:n]}*" for n in STEMS if n <= len(word))]


def _automaton(values: dict[str, object]) -> ahocorasick.Automaton | None:
    """Finds entries and phrases in words between single spaces, as ``(length with leading space, value)``."""
    found = ahocorasick.Automaton()
    for entry, value in values.items():
        pattern = f" {entry[:-1]}" if entry.endswith("*") else f" {entry} "
        found.add_word(pattern, (len(pattern), value))
    if not len(found):
        return None
    found.make_automaton()
    return found


@dataclass
class Lexicon:
    """Weights of toxic words and stems, phrases that are harmless, and slope and offset of the score."""

    weights: dict[str, float] = field(default_factory=dict)
    harmless: list[str] = field(default_factory=list)
    slope: float = 1.0
    offset: float = -3.0

    def automaton(self) -> ahocorasick.Automaton | None:
        return _automaton(self.weights | dict.fromkeys(self.harmless, 0.0))

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * x + self.offset)))


def toxic_weight(automaton: ahocorasick.Automaton | None, text: str) -> tuple[float, int, int]:
    """``(weight, n_found, n_words)``: the summed weight of the toxic words in ``text`` outside harmless phrases over
    the root of the number of words, by which chance finds grow; how many they are; and the number of words."""
    words = fold(text).split()
    line, weights, harmless = f" {' '.join(words)} ", {}, []
    for end, (size, weight) in automaton.iter(line) if automaton else ():
        start = end + 1 - size
        if weight:
            weights[start] = max(weight, weights.get(start, 0.0))
        else:
            harmless.append((start, end))
    kept = [w for at, w in weights.items() if not any(start <= at < end for start, end in harmless)]
    return sum(kept) / (len(words) + PRIOR_WORDS) ** 0.5, len(kept), len(words)


def _evidence(bad: np.ndarray, good: np.ndarray, all_bad: float, all_good: float) -> np.ndarray:
    """Log-likelihood ratio of an entry's presence in toxic and clean texts; 0 where it prefers clean ones."""
    share = (bad + good) / (all_bad + all_good)
    part = lambda n, usual: n * np.log(np.maximum(n, 1e-9) / np.maximum(usual, 1e-9))
    ratio = part(bad, all_bad * share) + part(good, all_good * share)
    ratio += part(all_bad - bad, all_bad * (1 - share)) + part(all_good - good, all_good * (1 - share))
    return np.where(bad * all_good > good * all_bad, 2 * ratio, 0.0)


def _choose(texts: list[list[int]], toxic: np.ndarray, n_words: int) -> dict[int, float]:
    """Entries that tell toxic texts apart, best first, and their log odds. Texts that already have a chosen entry count
    for ``KNOWN_SHARE``, so that words which merely accompany others, as in copies, stay out."""
    of = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    word = np.array([w for t in texts for w in t], np.int64)
    rows = np.split(np.argsort(word, kind="stable"), np.cumsum(np.bincount(word, minlength=n_words))[:-1])
    counts = lambda weight: np.bincount(word, weight[of], n_words)
    odds = np.log((counts(toxic * 1.0) + 0.5) / (toxic.sum() + 1) * ((~toxic).sum() + 1) / (counts(~toxic * 1.0) + 0.5))
    weight, chosen = np.ones(len(texts)), {}
    while True:
        bad, good = weight * toxic, weight * ~toxic
        gain = np.where(odds > 0, _evidence(counts(bad), counts(good), bad.sum(), good.sum()), 0.0)
        gain[[*chosen]] = 0.0
        best = int(gain.argmax())
        if gain[best] < LEAST_EVIDENCE:
            return chosen
        chosen[best] = float(odds[best])
        weight[of[rows[best]]] = KNOWN_SHARE


def _scale(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the texts' weights, drawn to a moderate slope."""
    slope, offset = 1.0, -2.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-(slope * x + offset)))
        v = p * (1 - p)
        grad = np.array([((toxic - p) * x).sum() - 0.01 * slope, (toxic - p).sum() - 0.01 * offset])
        curve = np.array([[(v * x * x).sum() + 0.01, (v * x).sum()], [(v * x).sum(), v.sum() + 0.01]])
        step = np.clip(np.linalg.solve(curve, grad), -2, 2)
        slope, offset = slope + step[0], offset + step[1]
        if abs(step).max() < 1e-6:
            break
    return max(float(slope), 0.0), float(offset)


def learn(texts: DataFrame) -> Lexicon:
    """Fit a lexicon on ``texts`` (``text, toxic``), a bounded set. Without both kinds of texts nothing is toxic."""
    texts = RoundTables(texts.sparkSession, "toxicity").cut(texts.select("text", "toxic"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                found[toxic].update({e for w in {*fold(text.as_py() or "").split()} for e in entries(w)} | {""})
            rows = [(w, c[w] * t, c[w] * (1 - t)) for t, c in enumerate(found) for w in c]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else ((), (), ()), (pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "bad", "good"])

    counts = texts.mapInArrow(words, "word string, bad long, good long").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    counts = RoundTables(texts.sparkSession, "toxic-words").cut(counts.where("bad > 1 OR word = ''"))
    total = counts.where("word = ''").first()  # every text has an empty word
    if total is None or not total["bad"] or not total["good"]:
        return Lexicon()
    prefers = F.col("bad") * F.log(F.col("bad") * (total["bad"] + total["good"]) / ((F.col("bad") + F.col("good")) * total["bad"]))
    best = counts.where("word != ''").orderBy(prefers.desc(), "word").limit(CANDIDATES)
    candidates = [r["word"] for r in best.select("word").collect()]
    if not candidates:
        return Lexicon()

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton({w: i for i, w in enumerate(candidates)})
        for batch in batches:
            lines = [f" {' '.join(fold(t.as_py() or '').split())} " for t in batch.column(0)]
            found = [sorted({i for _, (_, i) in automaton.iter(line)}) for line in lines]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], names=["words", "toxic"])

    rows = texts.mapInArrow(present, "words array<int>, toxic boolean").toArrow()
    toxic = np.array(rows.column("toxic").to_pylist(), bool)
    chosen = _choose(rows.column("words").to_pylist(), toxic, len(candidates))
    lexicon = Lexicon({candidates[w]: odds for w, odds in chosen.items()})
    lexicon.harmless = _harmless(texts, lexicon)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            weights = [toxic_weight(automaton, t.as_py() or "")[0] for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(weights, pa.float64()), batch.column(1)], names=["x", "toxic"])

    rows = texts.mapInArrow(weigh, "x double, toxic boolean").toArrow()
    order = np.argsort(x := rows.column("x").to_numpy(), kind="stable")
    lexicon.slope, lexicon.offset = _scale(x[order], np.array(rows.column("toxic").to_pylist(), float)[order])
    return lexicon


def _harmless(texts: DataFrame, lexicon: Lexicon) -> list[str]:
    """Pairs of a toxic word and its neighbour that nearly only clean texts have."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                words = fold(text.as_py() or "").split()
                toxic_words = {w for w in {*words} if not lexicon.weights.keys().isdisjoint(entries(w))}
                pairs = {f"{a} {b}" for a, b in zip(words, words[1:]) if a in toxic_words or b in toxic_words}
                found += [(p, toxic) for p in pairs]
            columns = [pa.array(c, k) for c, k in zip(zip(*found) if found else ((), ()), (pa.string(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays(columns, names=["phrase", "toxic"])

    counts = texts.mapInArrow(phrases, "phrase string, toxic boolean").groupBy("phrase").agg(F.count_if(~F.col("toxic")).alias("clean"), F.count("*").alias("n"))
    kept = counts.where((F.col("clean") >= LEAST_CLEAN) & (F.col("clean") >= CLEAN_SHARE * F.col("n")))
    return sorted(r["phrase"] for r in kept.select("phrase").collect())


def score_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """``doc_id, held_out, score, predicted, n_found, n_words`` of every row of ``docs`` (``doc_id, text``).

    ``score`` lies between 0 and 1 and depends on the text alone; ``predicted`` is 1 from ``TOXIC_SCORE`` on.
    The lexicon is learnt from about ``training_docs`` texts of each kind that ``labels`` (``doc_id, toxic``)
    covers and whose id, as text, has a CRC-32 that leaves another rest than 2 by 4; those with rest 2 are held out.

    A null or empty text has no words and the lowest score. A null id has no label and is not held out; an id
    labelled twice is toxic if one label says so. Equal rows get equal scores; further columns are ignored; an
    empty table gives no rows. Without labels of both kinds every score is low.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    marks = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out)
    marks = marks.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.max("toxic") == 1).alias("toxic"))
    n = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), F.lit(training_docs / max(1, n.get(True, 0)))).otherwise(F.lit(training_docs / max(1, n.get(False, 0))))
    marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
    # About twice ``training_docs`` ids at most, whatever the size of the corpus.
    lexicon = learn(docs.join(F.broadcast(marks), "doc_id").select("text", "toxic"))
    names = ["doc_id", "held_out", "score", "predicted", "n_found", "n_words"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            rows = [toxic_weight(automaton, t.as_py() or "") for t in batch.column(2)]
            x, found, n_words = np.array(rows, float).reshape(-1, 3).T
            scores = lexicon.score(x)
            columns = [pa.array(scores), pa.array((scores >= TOXIC_SCORE).astype(np.int32)), pa.array(found.astype(np.int64)), pa.array(n_words.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=names)

    return docs.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int, n_found long, n_words long")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = table(spark, data_dir, "documents", ["doc_id", "text"])
    return score_toxicity(docs, table(spark, data_dir, "labels", ["doc_id", "toxic"]))
