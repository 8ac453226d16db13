"""Import of the raw text files that the other jobs start from, into typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.vectors import parse_vector
from skein.operators.classify import drop_incomplete
from skein.operators.graph import friend_edges
from skein.plans.census import COLUMNS, KEY, NUMERIC
from skein.plans.clustering import DIMS
from skein.session import run_dir
from skein.sources.readers import read_adjacency, read_csv, read_lines
from skein.sources.writers import write_table

CENSUS_FIELDS = [c for c in COLUMNS if c != KEY]
_WIDTHS = {"friends": 2, "points": DIMS, "census": len(CENSUS_FIELDS)}


def _values(source: str, rows: DataFrame, fields: Column) -> DataFrame:
    return rows.select(F.lit(source).alias("source"), F.posexplode(fields).alias("position", "value"))


def import_raw_files(spark: SparkSession, friends: str, points: str, census: str, out_dir: str | None = None) -> DataFrame:
    """Read friend lines (``id<TAB>a,b,c``), point lines (58 numbers) and census lines (CSV without a
    header) from the three paths and write them as the tables ``friends``, ``points`` and ``census``.

    Point lines that are not 58 numbers go to ``rejected_points`` with a reason; census lines with an empty
    field are dropped. Returns what the tables hold: ``source, position, filled, total``, one row per field,
    with the number of values and their sum, or the sum of their lengths for text. A friend line has two
    fields, its user and its list entries.
    """
    out = out_dir or run_dir(spark, "raw_files")
    write_table(read_adjacency(spark, friends), f"{out}/friends")

    values, reason = parse_vector("text", DIMS)
    lines = read_lines(spark, points).select("text", values.alias("features"), reason.alias("reason"))
    write_table(lines.where("reason IS NULL").select("features"), f"{out}/points")
    write_table(lines.where("reason IS NOT NULL").select("text", "reason"), f"{out}/rejected_points")

    schema = ", ".join(f"{c} {'BIGINT' if c in NUMERIC else 'STRING'}" for c in CENSUS_FIELDS)
    write_table(drop_incomplete(read_csv(spark, census, CENSUS_FIELDS, schema)), f"{out}/census")

    people, lists = spark.read.parquet(f"{out}/census"), spark.read.parquet(f"{out}/friends")
    amounts = F.array(*[(F.col(c) if c in NUMERIC else F.length(c)).cast("double") for c in CENSUS_FIELDS])
    entry = friend_edges(lists).select(F.lit("friends").alias("source"), F.lit(1).alias("position"), F.col("dst").cast("double").alias("value"))
    found = (
        _values("friends", lists, F.array(F.col("user_id").cast("double"))).union(entry)
        .union(_values("points", spark.read.parquet(f"{out}/points"), F.col("features")))
        .union(_values("census", people, amounts))
    )
    sums = found.groupBy("source", "position").agg(F.count("value").alias("filled"), F.sum("value").alias("total"))
    fields = spark.createDataFrame([(s, i) for s, n in _WIDTHS.items() for i in range(n)], "source STRING, position INT")
    return fields.join(sums, ["source", "position"], "left").select(
        "source", "position", F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"), F.coalesce("total", F.lit(0.0)).alias("total"))
