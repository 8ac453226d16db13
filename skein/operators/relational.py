"""Generic relational helpers: key filters, the N-way alignment of time series and pairs within groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_keys(df: DataFrame, column: str, keys: Sequence | DataFrame) -> DataFrame:
    """Rows whose ``column`` is one of ``keys``: an ``isin`` for a literal list, a left semi join
    (no row duplication, key side deduplicated by the join) when the keys are a DataFrame."""
    if isinstance(keys, DataFrame):
        ids = keys.select(F.col(keys.columns[0]).alias(column))
        return df.join(ids, column, "left_semi")
    return df.where(F.col(column).isin(list(keys)))


def align_series(frames: Sequence[DataFrame], on: str | Sequence[str] = "time", fill: int = 0) -> DataFrame:
    """Any number of series side by side: one row for each key that a series has, missing values are ``fill``.

    Each frame holds the columns ``on``, which are unique in it, plus value columns of its own. All series move in
    one shuffle, and their order changes nothing."""
    keys = [on] if isinstance(on, str) else list(on)
    values = {c: f.schema[c].dataType for f in frames for c in f.columns if c not in keys}
    rows = [f.select(*keys, *[(F.col(v) if v in f.columns else F.lit(None)).cast(t).alias(v) for v, t in values.items()]) for f in frames]
    together = reduce(DataFrame.union, rows).groupBy(*keys).agg(*[F.max(v).alias(v) for v in values])
    return together.select(*keys, *[F.coalesce(F.col(v), F.lit(fill)).alias(v) for v in values])


#: Rows of a group that meet in one task, on either side.
PAIR_BLOCK = 1000


def pairs_within(rows: DataFrame, group: str, member: str, block: int = PAIR_BLOCK, keep_group: bool = False) -> DataFrame:
    """All pairs of rows that share ``group``, each once, the smaller ``member`` first.

    The columns are ``<column>_a`` and ``<column>_b`` for each column of ``rows`` but the group's,
    which comes first with ``keep_group``. A large group is
    cut into blocks and each pair of blocks is a join key of its own, so no task builds all pairs of a group."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
    rest = [c for c in rows.columns if c != group]
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    sized = rows.join(sizes, group)
    a = sized.select(F.col(group).alias("_group"), own.alias("_i"), others.alias("_j"), *[F.col(c).alias(f"{c}_a") for c in rest])
    b = sized.select(F.col(group).alias("_group"), others.alias("_i"), own.alias("_j"), *[F.col(c).alias(f"{c}_b") for c in rest])
    pairs = a.join(b, ["_group", "_i", "_j"]).where(F.col(f"{member}_a") < F.col(f"{member}_b"))
    pairs = pairs.withColumnRenamed("_group", group) if keep_group else pairs.drop("_group")
    return pairs.drop("_i", "_j")
