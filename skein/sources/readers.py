"""Readers for the line-oriented formats the jobs consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.vectors import parse_vector


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line: ``text``."""
    return spark.read.text(path).withColumnRenamed("value", "text")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line, text``: every text line with its 0-based place among all lines, files taken by name.

    Files are read in splits of any size. Lines are counted per split, and a running total over the splits, one
    row for each, gives the number of a split's first line. How files are cut up changes nothing."""
    lines = spark.read.text(path).select(
        F.col("value").alias("text"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("place"),
    )
    splits = lines.groupBy("file", "start").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")
    numbered = lines.join(splits.select("file", "start", shift.alias("shift")), ["file", "start"])
    return numbered.select((F.col("place") + F.col("shift")).alias("line"), "text")


def read_vectors(spark: SparkSession, path: str, dims: int | None = None) -> DataFrame:
    """Lines of space- or tab-separated numbers as ``position, features``; ``position`` is the 0-based
    line number. Invalid lines keep their number but are dropped."""
    values, reason = parse_vector("text", dims)
    return read_numbered_lines(spark, path).where(reason.isNull()).select(F.col("line").alias("position"), values.alias("features"))


def read_csv(spark: SparkSession, path: str, names: list[str], schema: str | None = None) -> DataFrame:
    """Headerless CSV with positional column names; types are inferred unless a schema is given."""
    reader = spark.read.option("header", False)
    if schema:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path).toDF(*names)


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``id<TAB>a,b,c`` lines as ``user_id, friends`` (the list text); a line without a tab has no friends."""
    lines = spark.read.text(path)
    parts = F.split("value", "\t", 2)
    return lines.select(
        F.trim(parts.getItem(0)).cast("bigint").alias("user_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("friends"),
    )


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Scan a Parquet table folder or file, pruned to ``columns``."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
