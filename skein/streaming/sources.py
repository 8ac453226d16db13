"""Streaming reads of Parquet tables (a file or a folder of part files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.sources.writers import _fs_path


def read_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table at ``path``; new files landing in its folder become new micro-batches.

    A single-file table is streamed from its parent folder with a file-name filter, because the
    file source watches folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = _fs_path(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files landing in ``path`` as a stream of lines: ``text``. Unlike a socket, a file
    source can be replayed from its checkpoint after a restart."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).withColumnRenamed("value", "text")
