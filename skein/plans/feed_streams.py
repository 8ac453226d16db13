"""Stream jobs over the raw message feed, run to the end of the available input.

Each job streams ``messages`` with a checkpoint in a fresh run folder, waits until all present
input is processed, and returns the result it staged or loaded. ``source`` may name another
Parquet table folder; new files landing there become new micro-batches on the next run with the
same ``out_dir``, which resumes from the checkpoint.

Counting jobs of one Spark application share one landed feed, unless they are given an ``out_dir``:
the first of them lands it, the others land what has arrived since.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import messages as MSG
from skein.plans.feed import CLEAN_MESSAGES_SQL, TRACKED_MESSAGES_SQL
from skein.session import output_root, run_dir
from skein.sources.writers import current_version, delete_own_folder, load_json_table, path_exists, write_version
from skein.streaming import feed as S
from skein.streaming.sinks import append_sink, preview_sink, run_stream, snapshot_sink, update_log_sink
from skein.streaming.sources import read_table_stream

HASHTAG_SCHEMA = "hashtag STRING, count BIGINT"
WINDOW_SCHEMA = "word STRING, count BIGINT, time TIMESTAMP"


def _raw(spark: SparkSession, data_dir: str, source: str | None, max_files: int | None) -> DataFrame:
    return read_table_stream(spark, source or f"{data_dir.rstrip('/')}/messages.parquet", max_files)


_LANDING = threading.Lock()


def land_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
              max_files: int | None = None, seconds: float | None = None) -> str:
    """Land what has arrived in the feed and return the folder of the landed log: ``<out_dir>/landing``, or one that all
    jobs of this application on the same feed share. With ``seconds`` the landing goes on for so long."""
    feed = source or f"{data_dir.rstrip('/')}/messages.parquet"
    shared = f"{output_root(spark)}/feeds/{spark.sparkContext.applicationId}/{hashlib.sha256(feed.encode()).hexdigest()[:16]}"
    out = f"{out_dir}/landing" if out_dir else shared
    with _LANDING:
        writer = S.ingest_writer(read_table_stream(spark, feed, max_files), out)
        run_stream(writer, f"{out}/_checkpoint", available_now=seconds is None, interval="10 seconds", duration=seconds)
    return out


def _landed(spark: SparkSession, data_dir: str, out_dir: str | None, source: str | None, max_files: int | None) -> DataFrame:
    """Land the feed and return its log as a stream."""
    return S.landed_stream(spark, land_feed(spark, data_dir, out_dir, source, max_files), max_files)


def message_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the raw feed as clean messages (one per msg_id, earliest arrival) and quarantine invalid
    payloads with a reason; returns the landed clean table."""
    out = out_dir or run_dir(spark, "message_ingest")
    raw = _raw(spark, data_dir, source, max_files_per_trigger)
    run_stream(S.ingest_writer(raw, out), f"{out}/_checkpoints/landing")
    return S.landed_messages(spark, out)


def timed_feed_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
                    max_files_per_trigger: int | None = None, length: int = 600, live: bool = False) -> DataFrame:
    """What each run of ``length`` seconds (whole minutes) read, rejected, kept for the first time, saw again and tracked:
    ``run_start, rows_read, invalid, clean, repeated, tracked``.

    A ``live`` feed is read for one run, which ends after finishing all that had arrived by then; the next call goes on
    from the checkpoint. Otherwise everything recorded so far is read. Runs are told apart by arrival time, so it does
    not matter where reading stops and starts again. The report is made when reading has ended."""
    out = land_feed(spark, data_dir, out_dir, source, max_files_per_trigger, length if live else None)
    run = lambda time: F.window(time, f"{length} seconds")["start"].alias("run_start")
    minutes = spark.read.parquet(f"{out}/arrivals")
    read = minutes.groupBy(run("minute")).agg(F.sum("rows").alias("rows_read"), F.sum("invalid").alias("invalid"))
    kept = S.landed_messages(spark, out).groupBy(run("received_at")).agg(
        F.count("*").alias("clean"), F.count_if(F.coalesce(MSG.is_tracked(), F.lit(False))).alias("tracked")
    )
    count = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    return read.join(kept, "run_start", "left").select(
        "run_start", "rows_read", "invalid", count("clean").alias("clean"),
        (F.col("rows_read") - F.col("invalid") - count("clean")).alias("repeated"), count("tracked").alias("tracked"),
    )


def running_hashtag_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running hashtag totals in checkpointed state; each micro-batch overwrites a JSON snapshot,
    which is loaded into a table after the stop. Ordered by count descending, hashtag ascending."""
    out = out_dir or run_dir(spark, "running_hashtag_counts")
    totals = S.hashtag_totals(_landed(spark, data_dir, out_dir, source, max_files_per_trigger))
    run_stream(snapshot_sink(totals, f"{out}/staged/hashtags"), f"{out}/_checkpoints/hashtags")
    loaded = load_json_table(spark, f"{out}/staged/hashtags", f"{out}/tables/hashtag_totals", HASHTAG_SCHEMA)
    return loaded.orderBy(F.desc("count"), F.asc("hashtag"))


def _windowed(spark: SparkSession, counts: DataFrame, out: str, key: str) -> DataFrame:
    run_stream(update_log_sink(counts, f"{out}/log"), f"{out}/_checkpoints/windows")
    if not path_exists(spark, f"{out}/log"):
        return spark.createDataFrame([], counts.schema).drop("period")
    return S.merged_windows(spark.read.parquet(f"{out}/log"), key)


def windowed_keyword_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-minute keyword counts by event time, late rows counted in full. Checkpointed state holds the counts of the
    latest landed batches; earlier ones are in a log, and the result adds both up."""
    out = out_dir or run_dir(spark, "windowed_keyword_counts")
    counts = S.keyword_windows(_landed(spark, data_dir, out_dir, source, max_files_per_trigger))
    return _windowed(spark, counts, out, "word")


def sliding_keyword_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keyword counts over 10-minute event-time windows starting every minute."""
    out = out_dir or run_dir(spark, "sliding_keyword_counts")
    counts = S.keyword_windows(_landed(spark, data_dir, out_dir, source, max_files_per_trigger),
                               600, 60)
    return _windowed(spark, counts, out, "word")


def windowed_hashtag_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Hashtag counts per one-minute event-time window, late rows counted in full."""
    out = out_dir or run_dir(spark, "windowed_hashtag_counts")
    counts = S.hashtag_windows(_landed(spark, data_dir, out_dir, source, max_files_per_trigger))
    return _windowed(spark, counts, out, "hashtag")


def windowed_keyword_counts_append(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   source: str | None = None, max_files_per_trigger: int | None = None,
                                   delay: str = "10 minutes") -> DataFrame:
    """Per-minute keyword counts appended once per closed window as JSON lines; a watermark of
    ``delay`` behind the latest event time drops rows that arrive later than that."""
    out = out_dir or run_dir(spark, "windowed_keyword_counts_append")
    counts = S.keyword_windows_closed(_landed(spark, data_dir, out_dir, source, max_files_per_trigger), delay)
    run_stream(append_sink(counts, f"{out}/staged/windows"), f"{out}/_checkpoints/windows")
    return spark.read.schema(WINDOW_SCHEMA).json(f"{out}/staged/windows")


def stream_batch_preview(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
                         max_files_per_trigger: int | None = None, rows: int = 10) -> DataFrame:
    """The first ``rows`` message texts of every micro-batch: ``batch_id, msg_id, received_at, text``."""
    out = out_dir or run_dir(spark, "stream_batch_preview")
    texts = MSG.decode(_raw(spark, data_dir, source, max_files_per_trigger)).select("msg_id", "received_at", "text")
    run_stream(preview_sink(texts, rows, f"{out}/preview"), f"{out}/_checkpoints/preview")
    return spark.read.parquet(f"{out}/preview").select("batch_id", "msg_id", "received_at", "text")


def _load_windows(spark: SparkSession, staged: str, tables: str) -> DataFrame:
    """Bring the windows that changed since the last load into ``<tables>/keyword_counts``.

    ``<tables>/keyword_periods`` keeps the counts of every landing period with their ``batch_id``, so those of earlier
    loads stay although their staged rows may be gone. Both tables are kept in versions, so an interrupted load leaves
    the state before it."""
    schema, periods = WINDOW_SCHEMA + ", period TIMESTAMP, batch_id BIGINT", f"{tables}/keyword_periods"
    rows = spark.createDataFrame([], schema)
    if path_exists(spark, staged):
        rows = rows.union(spark.read.schema(schema).json(staged))
    if before := current_version(spark, periods):
        rows = rows.union(spark.read.schema(schema).parquet(before))
    latest = rows.groupBy("word", "time", "period").agg(F.max_by("count", "batch_id").alias("count"), F.max("batch_id").alias("batch_id"))
    state = write_version(latest.select("word", "count", "time", "period", "batch_id"), periods)
    return spark.read.parquet(write_version(S.merged_windows(spark.read.parquet(state), "word"), f"{tables}/keyword_counts"))


def message_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
                       max_files_per_trigger: int | None = None, delete_staged: bool = False) -> DataFrame:
    """Whole stream job over tracked English messages: quarantine invalid payloads, keep running
    hashtag totals (JSON snapshot overwritten per micro-batch) and per-minute keyword counts
    (JSON lines appended per micro-batch), then load both into tables. Staged files are deleted
    only when ``delete_staged`` is set and both loads succeeded. Returns the keyword table."""
    out = out_dir or run_dir(spark, "message_stream_job")
    landing = land_feed(spark, data_dir, out_dir, source, max_files_per_trigger)
    kept = MSG.tracked(S.landed_stream(spark, landing, max_files_per_trigger))
    run_stream(snapshot_sink(S.hashtag_totals(kept), f"{out}/staged/hashtags"), f"{out}/_checkpoints/hashtags")
    kept = MSG.tracked(S.landed_stream(spark, landing))
    run_stream(update_log_sink(S.keyword_windows(kept), f"{out}/staged/keywords", fmt="json"),
               f"{out}/_checkpoints/keywords")
    load_json_table(spark, f"{out}/staged/hashtags", f"{out}/tables/hashtag_totals", HASHTAG_SCHEMA)
    loaded = _load_windows(spark, f"{out}/staged/keywords", f"{out}/tables")
    if delete_staged:
        delete_own_folder(spark, f"{out}/staged")
    return loaded.select("word", "count", "time")


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the final results, over views named after the tables. A stream's final
# state equals these batch computations.

_TOKENS = r"""lower(unnest(list_filter(string_split_regex(text, '[ \r\n]'), lambda t: t <> '')))"""


def _window_sql(messages_sql: str, predicate: str, key: str, minutes: int = 1) -> str:
    if minutes == 1:
        return f"""
SELECT {key}, count(*)::BIGINT AS count, CAST(date_trunc('minute', created_at) + INTERVAL 1 MINUTE AS TIMESTAMPTZ) AS time
FROM (SELECT created_at, {_TOKENS} AS {key} FROM ({messages_sql}) WHERE created_at IS NOT NULL)
WHERE {predicate} GROUP BY ALL"""
    return f"""
SELECT {key}, count(*)::BIGINT AS count,
       CAST(date_trunc('minute', created_at) - to_minutes(k) + to_minutes({minutes}) AS TIMESTAMPTZ) AS time
FROM (SELECT created_at, {_TOKENS} AS {key} FROM ({messages_sql}) WHERE created_at IS NOT NULL), range({minutes}) r(k)
WHERE {predicate} GROUP BY ALL"""


_KEYWORD = "word IN ('data', 'spark', 'ai', 'movie', 'good')"
_HASHTAG = "starts_with(hashtag, '#') AND length(hashtag) > 2"

MESSAGE_INGEST_SQL = CLEAN_MESSAGES_SQL

TIMED_FEED_RUNS_SQL = f"""
WITH kept AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, c.received_at) AS run_start, count(*) AS clean, count(t.msg_id) AS tracked
  FROM ({CLEAN_MESSAGES_SQL}) c LEFT JOIN ({TRACKED_MESSAGES_SQL}) t USING (msg_id) GROUP BY 1),
arrived AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS run_start, count(*) AS rows_read,
         count(*) FILTER (json_valid(payload) IS NOT TRUE
                          OR CASE WHEN json_valid(payload) THEN json_type(payload, '$.text') END IS DISTINCT FROM 'VARCHAR') AS invalid
  FROM messages GROUP BY 1)
SELECT run_start, rows_read, invalid, coalesce(clean, 0) AS clean, rows_read - invalid - coalesce(clean, 0) AS repeated,
       coalesce(tracked, 0) AS tracked
FROM arrived LEFT JOIN kept USING (run_start)
"""

RUNNING_HASHTAG_COUNTS_SQL = f"""
SELECT hashtag, count(*)::BIGINT AS count FROM (SELECT {_TOKENS} AS hashtag FROM ({CLEAN_MESSAGES_SQL}))
WHERE {_HASHTAG} GROUP BY hashtag
"""

WINDOWED_KEYWORD_COUNTS_SQL = _window_sql(CLEAN_MESSAGES_SQL, _KEYWORD, "word")
SLIDING_KEYWORD_COUNTS_SQL = _window_sql(CLEAN_MESSAGES_SQL, _KEYWORD, "word", 10)
WINDOWED_HASHTAG_COUNTS_SQL = _window_sql(CLEAN_MESSAGES_SQL, _HASHTAG, "hashtag")
MESSAGE_STREAM_JOB_SQL = _window_sql(TRACKED_MESSAGES_SQL, _KEYWORD, "word")
