"""Sinks for the stream jobs, each safe to replay after a failure.

A micro-batch that is re-run after a crash carries the same ``batch_id`` and the same rows, so
sinks that write one folder per batch id (overwriting it) never duplicate data, and the query's
checkpoint decides which batches are done.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skein.sources.writers import delete_own_folder, path_exists, write_version


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch into its own partition folder, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(root, batch_id))


def earlier_batches(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Rows that batches before ``batch_id`` wrote under ``root`` (None when nothing was written)."""
    if not path_exists(spark, root):
        return None
    return spark.read.parquet(root).where(F.col("batch_id") < batch_id)


def snapshot_sink(stream: DataFrame, path: str, fmt: str = "json") -> DataStreamWriter:
    """Keep only the latest complete result: each non-empty micro-batch is the next version of the table at ``path``.

    Of the versions that this run wrote, the last two stay, so that readers of the one before can finish."""
    written: list[str] = []

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                written.append(write_version(batch, path, fmt))
                if len(written) > 2:
                    delete_own_folder(batch.sparkSession, written.pop(0))
        finally:
            batch.unpersist()

    return stream.writeStream.outputMode("complete").foreachBatch(replace)


def append_sink(stream: DataFrame, path: str, fmt: str = "json") -> DataStreamWriter:
    """Append every closed window's rows (append mode needs a watermark on the window column)."""
    return stream.writeStream.outputMode("append").format(fmt).option("path", path)


def update_log_sink(stream: DataFrame, path: str, fmt: str = "parquet") -> DataStreamWriter:
    """Write each micro-batch's updated aggregate rows into a per-batch folder.

    The latest row of a key (highest ``batch_id``) is its current value; see :func:`latest_rows`.
    """

    def log(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id, fmt)

    return stream.writeStream.outputMode("update").foreachBatch(log)


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the highest ``batch_id`` of every key of an update log."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def preview_sink(stream: DataFrame, rows: int = 10, path: str | None = None) -> DataStreamWriter:
    """Show the first ``rows`` rows of every micro-batch; with ``path`` they are also kept per batch."""

    def show(batch: DataFrame, batch_id: int) -> None:
        head = batch.limit(rows)
        if path is None:
            head.show(rows, truncate=False)
        else:
            write_batch(head, path, batch_id)

    return stream.writeStream.outputMode("append").foreachBatch(show)


def run_stream(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
               interval: str | None = None, duration: float | None = None) -> StreamingQuery:
    """Run a checkpointed query to its end.

    With ``available_now`` it processes everything present and stops. Otherwise it runs with a
    processing-time trigger of ``interval`` for ``duration`` seconds, then finishes what has arrived until
    that moment and stops, however fast more arrives. The checkpoint lets a later run go on from there.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if not available_now:
        query = w.trigger(processingTime=interval or "60 seconds").start()
        query.awaitTermination(duration)
        query.stop()
        _raise_failure(query)
    # This trigger fixes the input when it starts; a batch that the stop cut off is repeated first.
    query = w.trigger(availableNow=True).start()
    query.awaitTermination()
    _raise_failure(query)
    return query


def _raise_failure(query: StreamingQuery) -> None:
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")
