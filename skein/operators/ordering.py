"""Prefix sums over a global order without funnelling every row through one task.

An unpartitioned window (``Window.orderBy``) moves the whole input into a single task. Here the
order column is cut into range buckets at approximate quantiles; each bucket is windowed on its
own and shifted by the totals of the buckets before it. The per-bucket totals are one row per
bucket, a bound fixed by the bucket count, so they are broadcast.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.session import shuffle_partitions


def running_totals(
    df: DataFrame,
    order: str,
    sums: dict[str, Column],
    descending: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Add inclusive running sums named by ``sums`` over the order of the unique column ``order``.

    ``sums`` maps output names to per-row numeric expressions. Rows must have distinct values of
    ``order``; ties would make a running sum depend on task order.
    """
    spark = df.sparkSession
    n = buckets or shuffle_partitions(spark)
    probs = [i / n for i in range(1, n)]
    splits = sorted(set(df.approxQuantile(order, probs, 0.001))) if n > 1 else []
    bucket = F.lit(0)
    ranged = df
    if splits:  # found by binary search, so thousands of buckets cost little more than a few
        bounds = [float("-inf"), *splits, float("inf")]
        value = df.withColumn("_order", F.col(order).cast("double"))
        ranged = Bucketizer(splits=bounds, inputCol="_order", outputCol="_range", handleInvalid="keep").transform(value)
        bucket = -F.col("_range") if descending else F.col("_range")
    keyed = ranged.select(*df.columns, bucket.alias("_bucket"), *[e.alias(f"_v_{k}") for k, e in sums.items()])

    totals = keyed.groupBy("_bucket").agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in sums])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in sums]
    )

    ordering = F.col(order).desc() if descending else F.col(order).asc()
    within = Window.partitionBy("_bucket").orderBy(ordering).rowsBetween(Window.unboundedPreceding, 0)
    local = keyed.select("*", *[F.sum(f"_v_{k}").over(within).alias(f"_c_{k}") for k in sums])
    joined = local.join(F.broadcast(offsets), "_bucket")
    out = joined.select(
        *df.columns, *[(F.col(f"_c_{k}") + F.col(f"_o_{k}")).alias(k) for k in sums]
    )
    return out


def dense_index(df: DataFrame, column: str = "id", name: str = "idx") -> DataFrame:
    """0-based position of each row in ascending order of the unique column ``column``."""
    ranked = running_totals(df, column, {"_pos": F.lit(1)})
    return ranked.select(*df.columns, (F.col("_pos") - 1).cast("bigint").alias(name))
