"""The message feed: clean landing, feed filter, token counts and time windows.

The same per-message logic serves whole-table batch jobs and each micro-batch of the stream
jobs, so a stream's final state can be checked against one batch run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions import payload as P
from skein.functions.timefmt import minute_label, utc_label, utc_wall
from skein.functions.text import REPORT_KEYWORDS, TRACKED_TERMS, is_hashtag, line_tokens, mentions_tracked_term, whitespace_tokens

CLEAN_COLUMNS = ["msg_id", "received_at", "created_at", "author_id", "lang", "text"]


def decode(rows: DataFrame) -> DataFrame:
    """Add ``text``, ``lang`` and ``reason`` (null when valid) from ``payload``; one JSON parse per row."""
    parsed = rows.select("*", P.parse_json("payload").alias("_doc"))
    doc = F.col("_doc")
    return parsed.select(
        *rows.columns, P.text_of(doc).alias("text"), P.lang_of(doc).alias("lang"),
        P.invalid_reason(F.col("payload"), doc).alias("reason"),
    )


def clean_messages(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` of raw feed rows; see :func:`split_decoded`."""
    return split_decoded(decode(raw))


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` of decoded feed rows.

    clean: one row per msg_id that has a valid row, taken whole from its earliest valid arrival
    (CLEAN_COLUMNS). Rows equal in msg_id and received_at are exact copies, so the choice is
    deterministic even when redelivered copies disagree. The ``min_by`` aggregate is partial, so
    a message copied a million times leaves each task as one row.

    quarantine: ``msg_id, received_at, reason`` for every distinct invalid arrival.
    """
    row = F.struct(*[c for c in CLEAN_COLUMNS if c != "msg_id"])
    # Invalid rows get no ordering key, so min_by skips them; filtering after the aggregate (not
    # before it) keeps the optimizer from re-parsing the payload inside a pushed-down filter.
    valid_at = F.when(F.col("reason").isNull(), F.col("received_at"))
    earliest = decoded.groupBy("msg_id").agg(F.min_by(row, valid_at).alias("m"))
    clean = earliest.where(F.col("m").isNotNull()).select("msg_id", "m.*")
    invalid = decoded.where(F.col("reason").isNotNull()).select("msg_id", "received_at", "reason")
    return clean, invalid.dropDuplicates(["msg_id", "received_at"])


def is_tracked(terms: Sequence[str] = TRACKED_TERMS, languages: Sequence[str] = ("en",)) -> Column:
    """Whether a message is in one of ``languages`` and its lower-cased whitespace tokens mention a tracked term."""
    return F.col("lang").isin(list(languages)) & mentions_tracked_term(whitespace_tokens("text"), terms)


def tracked(clean: DataFrame, terms: Sequence[str] = TRACKED_TERMS, languages: Sequence[str] = ("en",)) -> DataFrame:
    """The messages that :func:`is_tracked` keeps."""
    return clean.where(is_tracked(terms, languages))


def time_labels(df: DataFrame, time: str) -> DataFrame:
    """Add ``time_label`` (UTC ``yyyy-MM-dd HH:mm:ss``, fractions cut) and ``minute_label``
    (UTC ``HH:mm``) of the instant in ``time``."""
    return df.select("*", utc_label(time).alias("time_label"), minute_label(time).alias("minute_label"))


def line_token_rows(messages: DataFrame, time: str | None, *more: str) -> DataFrame:
    """One row per lower-cased line token: ``token`` plus ``ts`` when a time column is given, and columns ``more``."""
    cols = [F.col(time).alias("ts")] if time else []
    rows = messages.select(*cols, *more, F.explode(line_tokens("text")).alias("raw"))
    return rows.select(*["ts"] * bool(time), *more, F.lower("raw").alias("token"))


def keyword_tokens(messages: DataFrame, time: str | None, *more: str, keywords: Sequence[str] = REPORT_KEYWORDS) -> DataFrame:
    """Token rows that equal a keyword exactly, as ``word`` (plus ``ts`` and ``more``)."""
    rows = line_token_rows(messages, time, *more)
    return rows.where(F.col("token").isin(list(keywords))).withColumnRenamed("token", "word")


def hashtag_tokens(messages: DataFrame, time: str | None, *more: str) -> DataFrame:
    """Token rows that are hashtags (``#`` plus at least two characters), as ``hashtag``."""
    rows = line_token_rows(messages, time, *more)
    return rows.where(is_hashtag("token")).withColumnRenamed("token", "hashtag")


def window_counts(tokens: DataFrame, key: str, length: str = "60 seconds", slide: str | None = None) -> DataFrame:
    """``<key>, count, time`` per event-time window of ``ts``; ``time`` is the window end."""
    win = F.window("ts", length, slide) if slide else F.window("ts", length)
    counts = tokens.groupBy(win.alias("w"), key).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(key, "count", F.col("w.end").alias("time"))


def trending(uses: DataFrame, item: str, k: int = 10) -> DataFrame:
    """``day, rank, <item>, users, users_before``: the ``k`` items of every UTC day that gained most users.

    ``uses`` holds ``ts``, ``author_id`` and the item; a user counts once a day. Items without more users than on the
    day before are left out, ties go to the smaller item. An item that everybody uses leaves each task as one row per
    day and user, and only daily totals are compared.
    """
    daily = uses.select(F.to_date(utc_wall("ts")).alias("day"), item, "author_id").distinct()
    users = daily.groupBy(item, "day").agg(F.count(F.lit(1)).alias("users"))
    days = Window.partitionBy(item).orderBy("day")
    day_before = F.lag("day").over(days) == F.date_sub("day", 1)
    before = F.when(day_before, F.lag("users").over(days)).otherwise(F.lit(0).cast("long"))
    risen = users.withColumn("users_before", before).where(F.col("users") > F.col("users_before"))
    best = Window.partitionBy("day").orderBy(F.desc(F.col("users") - F.col("users_before")), F.asc(item))
    ranked = risen.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    return ranked.select("day", "rank", item, "users", "users_before")
