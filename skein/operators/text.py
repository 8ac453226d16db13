"""Word counting and top-k over text columns.

Counts explode tokens inside one whole-stage-codegen span and aggregate with a map-side partial
aggregate, so a word that makes up a third of the corpus still leaves each task as one row.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.text import is_stop_word, whitespace_tokens, word_runs
from skein.session import RoundTables


def word_count(df: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of every whitespace token, case and punctuation kept: ``word, count``."""
    tokens = df.select(F.explode(whitespace_tokens(text)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def words(df: DataFrame, text: str = "text") -> DataFrame:
    """One row per lower-cased word occurrence: ``word``."""
    runs = df.select(F.explode(word_runs(text)).alias("run"))
    return runs.select(F.lower("run").alias("word"))


def clean_word_count(df: DataFrame, text: str = "text", stop_words: Iterable[str] | None = None) -> DataFrame:
    """Occurrences of lower-cased words that are not stop words: ``word, count``."""
    kept = words(df, text).where(~is_stop_word("word", stop_words))
    return kept.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_counts(counts: DataFrame, k: int = 5, key: str = "word", value: str = "count") -> DataFrame:
    """The ``k`` largest counts, ties by ascending key, with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each task keeps its own top k and only
    those rows reach the final merge; the rank is numbered over at most k rows.
    """
    order = [F.desc(value), F.asc(key)]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, value)


def word_scores(df: DataFrame, group: str, text: str = "text", stop_words: Iterable[str] | None = None) -> DataFrame:
    """``<group>, word, count, groups, score`` of the words that are in some groups of rows but not in all.

    ``score`` is the word's count in the group times ln(number of groups / groups that hold the word)."""
    runs = df.select(group, F.explode(word_runs(text)).alias("run")).select(group, F.lower("run").alias("word"))
    counts = runs.where(~is_stop_word("word", stop_words)).groupBy(group, "word").agg(F.count(F.lit(1)).alias("count"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("groups"))
    total = df.select(group).distinct().count()
    return counts.join(spread.where(F.col("groups") < total), "word").select(
        group, "word", "count", "groups", (F.col("count") * F.log(F.lit(float(total)) / F.col("groups"))).alias("score"))


def distinctive_words(df: DataFrame, group: str, k: int = 10, text: str = "text",
                      stop_words: Iterable[str] | None = None) -> DataFrame:
    """``<group>, rank, word, count, groups, score``: the ``k`` words that set each group of rows apart.

    Scores are those of :func:`word_scores`. They count as equal when they agree to six decimals; ties go to the
    smaller word.
    """
    scored = word_scores(df, group, text, stop_words)
    w = Window.partitionBy(group).orderBy(F.desc(F.round("score", 6)), F.asc("word"))
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(group, "rank", "word", "count", "groups", "score")


#: Groups whose words are compared with those of as many others in one task.
GROUPS_AT_ONCE = 1000
_WORDS_AT_ONCE = 2000


def similar_groups(scores: DataFrame, group: str, k: int = 5, block: int = GROUPS_AT_ONCE) -> DataFrame:
    """``<group>, rank, similar_<group>, shared, similarity``: the ``k`` groups whose words are most alike.

    ``scores`` comes from :func:`word_scores`. ``similarity`` is the cosine of two groups' scores and ``shared`` the
    number of words in both; groups that share none are left out. Similarities count as equal when they agree to six
    decimals; ties go to the smaller group. Groups are cut into blocks of about ``block``. Each pair of blocks is
    compared in one task, which hands on the ``k`` best of each group, so pairs of groups are not shuffled.
    """
    tables = RoundTables(scores.sparkSession, "similar-groups")
    words = tables.cut(scores.select("word").distinct().select("word", F.monotonically_increasing_id().alias("word_no")))
    entry = F.struct("word_no", "score")
    vectors = scores.join(words, "word").groupBy(group).agg(F.collect_list(entry).alias("entries"))
    vectors = tables.cut(vectors.select(F.col(group).alias("name"), F.col("entries.word_no").alias("words"), F.col("entries.score").alias("scores")))
    blocks = -(-vectors.count() // block) or 1
    own, other = F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    placed = vectors.select("*", own.alias("own"), other.alias("other"))
    tiles = placed.groupBy(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    best = tiles.applyInPandas(lambda tile: _most_alike(tile, k), "name string, other string, shared long, similarity double")
    w = Window.partitionBy("name").orderBy(F.desc(F.round("similarity", 6)), F.asc("other"))
    ranked = best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(F.col("name").alias(group), "rank", F.col("other").alias(f"similar_{group}"), "shared", "similarity")


def _most_alike(tile: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` most similar groups in the other block for each group of a pair of blocks, or of one block with itself."""
    tile = tile.sort_values("name")
    first = tile["own"].min()
    sides = [tile[tile["own"] == first], tile[tile["own"] != first]]
    if (tile["own"] == tile["other"]).all():
        sides[1] = sides[0]
    if not len(sides[1]):
        return tile.head(0).assign(other="", shared=0, similarity=0.0)[["name", "other", "shared", "similarity"]]

    flat = []
    for side in sides:
        row = np.repeat(np.arange(len(side)), side["words"].map(len))
        norms = side["scores"].map(lambda s: np.sqrt(np.dot(s, s))).to_numpy()
        flat.append((row, np.concatenate(side["words"].to_numpy()), np.concatenate(side["scores"].to_numpy()) / norms[row]))
    both = np.intersect1d(flat[0][1], flat[1][1])
    shape = len(sides[0]), len(sides[1])
    similarity, shared = np.zeros(shape), np.zeros(shape, np.int64)
    for at in range(0, len(both), _WORDS_AT_ONCE):
        words, dense = both[at:at + _WORDS_AT_ONCE], []
        for side, (row, word, weight) in zip(sides, flat):
            column = np.minimum(np.searchsorted(words, word), len(words) - 1)
            here = words[column] == word
            dense.append(np.zeros((len(side), len(words))))
            dense[-1][row[here], column[here]] = weight[here]
        similarity += dense[0] @ dense[1].T
        shared += ((dense[0] > 0).astype(np.float32) @ (dense[1] > 0).astype(np.float32).T).astype(np.int64)
    if sides[0] is sides[1]:
        np.fill_diagonal(shared, 0)

    found = []
    names = [side["name"].to_numpy() for side in sides]
    for a, b, s, n in [(*names, similarity, shared), (*names[::-1], similarity.T, shared.T)][:1 if sides[0] is sides[1] else 2]:
        order = np.argsort(np.where(n > 0, -np.floor(s * 1e6 + 0.5), np.inf), axis=1, kind="stable")[:, :k]
        row = np.repeat(np.arange(len(a)), order.shape[1])
        column = order.ravel()
        row, column = row[n[row, column] > 0], column[n[row, column] > 0]
        found.append(pd.DataFrame({"name": a[row], "other": b[column], "shared": n[row, column], "similarity": s[row, column]}))
    return pd.concat(found)


def distinct_estimate(df: DataFrame, column: str = "word", relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct values: one row, ``distinct_words``."""
    est = F.approx_count_distinct(column, rsd=relative_error).cast("double")
    return df.agg(est.alias("distinct_words"))
