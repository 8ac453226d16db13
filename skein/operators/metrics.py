"""Exact binary-classification metrics from ``(probability, label)`` rows.

Tied scores form one threshold. Cumulative counts over descending thresholds come from
:func:`skein.operators.ordering.running_totals`, which windows range buckets of the scores in
parallel instead of sorting every row in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.ordering import running_totals


def threshold_counts(scored: DataFrame, score: str = "probability", label: str = "label") -> DataFrame:
    """Per distinct score: ``threshold, pos, neg`` and cumulative ``tp, fp`` at or above it,
    plus the class totals ``P, N``."""
    per = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 1.0, 0).otherwise(1)).alias("neg"),
    )
    cum = running_totals(per, "threshold", {"tp": F.col("pos"), "fp": F.col("neg")}, descending=True)
    totals = scored.agg(
        F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).alias("P"),
        F.sum(F.when(F.col(label) == 1.0, 0).otherwise(1)).alias("N"),
    ).first()
    return cum.select("*", F.lit(totals["P"] or 0).alias("P"), F.lit(totals["N"] or 0).alias("N"))


def roc_curve(scored: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """``threshold, fpr, tpr`` per distinct score, plus the origin at threshold +infinity. ``counts`` are
    the rows' :func:`threshold_counts` if at hand, here and below."""
    c = counts or threshold_counts(scored)
    pts = c.select("threshold", F.try_divide(F.col("fp"), F.col("N")).alias("fpr"),
                   F.try_divide(F.col("tp"), F.col("P")).alias("tpr"))
    origin = scored.agg(F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts)


def pr_curve(scored: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """``threshold, recall, precision`` per distinct score, plus the recall-0 point that carries
    the precision of the highest threshold."""
    c = counts or threshold_counts(scored)
    pts = c.select("threshold", F.try_divide(F.col("tp"), F.col("P")).alias("recall"),
                   F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))
    start = pts.agg(F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("recall"),
                    F.max_by("precision", "threshold").alias("precision"))
    return start.unionByName(pts)


def area_under_roc(scored: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """One row, ``auc``: trapezoids between consecutive ROC points over distinct thresholds."""
    c = counts or threshold_counts(scored)
    step = F.col("neg") * (F.lit(2.0) * F.col("tp") - F.col("pos"))
    return c.agg(F.try_divide(F.sum(step), F.lit(2.0) * F.first("P") * F.first("N")).alias("auc"))


def accuracy(scored: DataFrame) -> DataFrame:
    return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """``actual, predicted, count``: all four cells of a binary classifier, zero cells included."""
    cells = {(a, p): f"c{int(a)}{int(p)}" for a in (0.0, 1.0) for p in (0.0, 1.0)}
    one = scored.agg(*[
        F.sum(((F.col("label") == a) & (F.col("prediction") == p)).cast("bigint")).alias(name)
        for (a, p), name in cells.items()
    ])
    long = one.unpivot([], list(cells.values()), "cell", "count")
    return long.select(
        F.substring("cell", 2, 1).cast("double").alias("actual"), F.substring("cell", 3, 1).cast("double").alias("predicted"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def group_counts(scored: DataFrame, columns: list[str]) -> DataFrame:
    """``column, category, rows, actual, predicted, found`` for each value of each of ``columns``.

    ``scored`` also holds ``label`` and ``prediction`` (1 for the wanted class): ``actual`` rows have that label,
    ``predicted`` rows that prediction and ``found`` rows both."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("category")) for c in columns])).alias("v")
    is_so, said_so = F.col("label") == 1, F.col("prediction") == 1
    return scored.select(values, "label", "prediction").groupBy("v.column", "v.category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_so).alias("actual"), F.count_if(said_so).alias("predicted"),
        F.count_if(is_so & said_so).alias("found"))
