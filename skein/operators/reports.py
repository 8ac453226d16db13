"""Keyword time-series reports: staged counts, long-to-wide pivot, totals, shares and records.

The wide table has one column per tracked keyword. It is built with a single grouped pivot over
explicitly listed keywords (no join per keyword, no extra pass to discover pivot values), after
filtering to those keywords so periods holding only other words get no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.timefmt import minute_label, parse_utc


def load_staged_counts(staged: DataFrame) -> DataFrame:
    """One row per distinct ``(feed, word, time)``; ``time`` parsed as a UTC timestamp.

    Re-appended copies of a row carry the same count, so ``max`` keeps that count and the result
    does not depend on load order.
    """
    keyed = staged.groupBy("feed", "word", "time").agg(F.max("count").alias("count"))
    return keyed.select("feed", "word", "count", parse_utc("time").alias("time"))


def keyword_series(counts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``word, time, count``: each keyword's count per time, summed over feeds; no zero rows."""
    tracked = counts.where(F.col("word").isin(list(keywords)))
    return tracked.groupBy("word", "time").agg(F.sum("count").alias("count"))


def pivot_counts(counts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Wide table: ``time`` and one BIGINT column per keyword, zero where a keyword is absent."""
    tracked = counts.where(F.col("word").isin(list(keywords)))
    wide = tracked.groupBy("time").pivot("word", list(keywords)).agg(F.sum("count"))
    return wide.select("time", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in keywords])


def period_totals(wide: DataFrame, keywords: Sequence[str]) -> DataFrame:
    total = sum((F.col(k) for k in keywords[1:]), F.col(keywords[0]))
    return wide.select("time", total.alias("total"))


def _stack(one_row: DataFrame, names: Sequence[str], key: str, value: str) -> DataFrame:
    return one_row.unpivot([], list(names), key, value)


def keyword_totals(wide: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Exactly one row per keyword: ``word, total`` (0 when it never occurs)."""
    sums = wide.agg(*[F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias(k) for k in keywords])
    return _stack(sums, keywords, "word", "total")


def period_breakdown(wide: DataFrame, keywords: Sequence[str], time=None) -> DataFrame:
    """Wide rows back to ``time, word, count``, one row per keyword and period, zeros included;
    with ``time``, only that exact period (a drill-down)."""
    rows = wide if time is None else wide.where(F.col("time") == F.lit(time))
    return rows.unpivot(["time"], list(keywords), "word", "count")


def series_peaks(wide: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``series, peak``: the largest period total and the largest value of every keyword column."""
    total = sum((F.col(k) for k in keywords[1:]), F.col(keywords[0]))
    peaks = wide.agg(
        F.coalesce(F.max(total), F.lit(0)).cast("bigint").alias("total"),
        *[F.coalesce(F.max(k), F.lit(0)).cast("bigint").alias(k) for k in keywords],
    )
    return _stack(peaks, ["total", *keywords], "series", "peak")


def keyword_shares(wide: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``word, total, share`` over the whole wide table; share is null when all totals are 0."""
    sums = wide.agg(*[F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias(k) for k in keywords])
    grand = sum((F.col(k) for k in keywords[1:]), F.col(keywords[0]))
    with_grand = sums.select("*", grand.alias("_grand"))
    long = with_grand.unpivot(["_grand"], list(keywords), "word", "total")
    return long.select("word", "total", F.try_divide(F.col("total").cast("double"), F.col("_grand")).alias("share"))


def keyword_shares_by_period(wide: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``time, word, share`` of each keyword within its period's total."""
    total = sum((F.col(k) for k in keywords[1:]), F.col(keywords[0]))
    long = wide.select("*", total.alias("_total")).unpivot(["time", "_total"], list(keywords), "word", "count")
    return long.select("time", "word", F.try_divide(F.col("count").cast("double"), F.col("_total")).alias("share"))


def first_periods(wide: DataFrame, n: int = 8) -> DataFrame:
    """The n earliest rows of the wide table."""
    return wide.orderBy("time").limit(n)


def dashboard_records(wide: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``time, minute_label, count, record``: the ``HH:mm`` label, a keyword -> count map with keys
    in alphabetical order, and the compact JSON ``{"Time": ..., "count": {...}}``."""
    ordered = sorted(keywords)
    counts = F.create_map(*[x for k in ordered for x in (F.lit(k), F.col(k))])
    label = minute_label("time")
    rows = wide.select("time", label.alias("minute_label"), counts.alias("count"))
    record = F.to_json(F.struct(F.col("minute_label").alias("Time"), F.col("count").alias("count")))
    return rows.select("time", "minute_label", "count", record.alias("record"))


