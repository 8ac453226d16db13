"""Stream jobs of the message feed, in two layers.

The landing stream turns raw feed rows into a log of clean messages and quarantines invalid rows. Every
message counts by its earliest valid arrival. When that is only found after a later copy has landed, the
log takes the later copy back (``change`` -1) and adds the earlier one (+1). Counting streams read the log
as their own stream and add up ``change``, so files may come in any order and in batches of any size.

Any number of counting streams can read one log. Each is checkpointed: a stopped job resumes without losing
or repeating input. No result drops late rows for a watermark on event time unless it says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skein.operators import messages as MSG
from skein.streaming.sinks import earlier_batches, latest_rows, write_batch
from skein.streaming.sources import read_table_stream

#: The log's own clock ticks once a landed batch, from 1970 on. Counts are kept apart by periods of that clock, and
#: leave the state of a counting stream when so much time has passed on it after their period.
PERIOD, KEPT = "100 seconds", "100 seconds"


def ingest_writer(raw: DataFrame, out: str) -> DataStreamWriter:
    """Land clean messages under ``<out>/clean``, invalid rows under ``<out>/quarantine`` and how many rows came in
    each minute under ``<out>/arrivals``.

    A batch adds messages that are new or arrived earlier than the copy landed so far. To tell, it reads earlier
    batches only within its own ``msg_id`` range: ids are time-ordered and every batch is written sorted by id, so
    Parquet statistics skip the files of other periods. Output folders are per batch id and replaced on replay.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        # Every result reads the batch again and parses what it needs: a batch kept in memory is many times its files' size.
        spark, decoded = batch.sparkSession, MSG.decode(batch)
        clean, quarantine = MSG.split_decoded(decoded)
        bounds = batch.agg(F.min("msg_id").alias("lo"), F.max("msg_id").alias("hi")).first()
        within = F.col("msg_id").between(bounds["lo"], bounds["hi"])
        before = earlier_batches(spark, f"{out}/clean", batch_id)
        if before is None or bounds["lo"] is None:
            changes = clean.withColumn("change", F.lit(1))
        else:
            changes = _changes(clean, before.where(within))
        clock = F.timestamp_seconds(F.lit(batch_id)).alias("landed")
        write_batch(changes.select(*MSG.CLEAN_COLUMNS, "change", clock).sortWithinPartitions("msg_id"), f"{out}/clean", batch_id)
        before = earlier_batches(spark, f"{out}/quarantine", batch_id)
        if before is not None and bounds["lo"] is not None:
            quarantine = quarantine.join(before.where(within).select("msg_id", "received_at"), ["msg_id", "received_at"], "left_anti")
        write_batch(quarantine.sortWithinPartitions("msg_id"), f"{out}/quarantine", batch_id)
        minutes = decoded.groupBy(F.date_trunc("minute", "received_at").alias("minute")).agg(
            F.count("*").alias("rows"), F.count("reason").alias("invalid")
        )
        write_batch(minutes, f"{out}/arrivals", batch_id)

    return raw.writeStream.foreachBatch(land)


def _changes(clean: DataFrame, before: DataFrame) -> DataFrame:
    """What ``clean`` changes in the log ``before`` it: messages to add and later copies to take back."""
    first = before.groupBy("msg_id").agg(F.min("received_at").alias("first"))
    added = clean.join(first, "msg_id", "left").where("first IS NULL OR received_at < first").withColumn("change", F.lit(1))
    replaced = added.where("first IS NOT NULL").select("msg_id", F.col("first").alias("received_at"))
    # The earliest landed copy is in the log once and was never taken back.
    back = before.join(replaced, ["msg_id", "received_at"], "left_semi").withColumn("change", F.lit(-1))
    return added.drop("first").unionByName(back.select(*MSG.CLEAN_COLUMNS, "change"))


def landed_messages(spark: SparkSession, out: str) -> DataFrame:
    """The clean messages landed under ``<out>/clean``: one row per ``msg_id``, its earliest valid arrival."""
    log = spark.read.parquet(f"{out}/clean")
    if log.where("change < 0").isEmpty():
        return log.select(*MSG.CLEAN_COLUMNS)
    row = F.struct(*[c for c in MSG.CLEAN_COLUMNS if c != "msg_id"])
    return log.groupBy("msg_id").agg(F.min_by(row, "received_at").alias("m")).select("msg_id", "m.*")


def landed_stream(spark: SparkSession, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log under ``<out>/clean`` as a stream: messages with ``change`` and ``landed``."""
    return read_table_stream(spark, f"{out}/clean", max_files_per_trigger).select(*MSG.CLEAN_COLUMNS, "change", "landed")


def hashtag_totals(messages: DataFrame) -> DataFrame:
    """Running ``hashtag, count`` over everything seen so far."""
    totals = MSG.hashtag_tokens(messages, None, "change").groupBy("hashtag").agg(F.sum("change").alias("count"))
    return totals.where("count > 0")


def _window_ends(length: int, slide: int) -> Column:
    """Ends of the windows of ``length`` seconds, one starting every ``slide`` seconds, that hold ``ts``."""
    last = F.floor(F.unix_seconds("ts") / slide) * slide + length
    return F.transform(F.sequence(F.lit(0), F.lit(length // slide - 1)), lambda i: F.timestamp_seconds(last - i * slide))


def _by_landing(tokens: DataFrame, key: str, length: int, slide: int) -> DataFrame:
    rows = tokens.select(key, "change", "landed", F.explode(_window_ends(length, slide)).alias("time"))
    counts = rows.groupBy(key, "time", F.window("landed", PERIOD).alias("w")).agg(F.sum("change").alias("count"))
    return counts.select(key, "count", "time", F.col("w.start").alias("period"))


def keyword_windows(messages: DataFrame, length: int = 60, slide: int = 60) -> DataFrame:
    """``word, count, time, period``: keyword counts per event-time window (``created_at``) and landing period; rows
    without event time are skipped.

    Rows come in the order of ``landed``, so the counts of a period leave the state soon after it. A message that is
    late by its event time counts in the period that it lands in. :func:`merged_windows` adds the periods up."""
    timed = messages.where("created_at IS NOT NULL").withWatermark("landed", KEPT)
    return _by_landing(MSG.keyword_tokens(timed, "created_at", "change", "landed"), "word", length, slide)


def hashtag_windows(messages: DataFrame, length: int = 60) -> DataFrame:
    """``hashtag, count, time, period``, as in :func:`keyword_windows`."""
    timed = messages.where("created_at IS NOT NULL").withWatermark("landed", KEPT)
    return _by_landing(MSG.hashtag_tokens(timed, "created_at", "change", "landed"), "hashtag", length, length)


def merged_windows(log: DataFrame, key: str) -> DataFrame:
    """``<key>, count, time`` from an update log of :func:`keyword_windows` or :func:`hashtag_windows`."""
    counts = latest_rows(log, [key, "time", "period"]).groupBy(key, "time").agg(F.sum("count").alias("count"))
    return counts.where("count > 0").select(key, "count", "time")


def keyword_windows_closed(messages: DataFrame, delay: str = "10 minutes", length: str = "60 seconds") -> DataFrame:
    """Keyword counts per window, emitted once when the watermark (latest event time minus
    ``delay``) passes the window end; rows older than the watermark are dropped."""
    timed = messages.where(F.col("created_at").isNotNull()).withWatermark("created_at", delay)
    tokens = MSG.keyword_tokens(timed, "created_at", "change")
    counts = tokens.groupBy(F.window("ts", length).alias("w"), "word").agg(F.sum("change").alias("count"))
    return counts.where("count > 0").select("word", "count", F.col("w.end").alias("time"))
