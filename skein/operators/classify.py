"""Categorical encoding, keyed train/test split and logistic regression with Spark ML.

Category indices follow descending frequency, ties by ascending value, so index 0 is the most
frequent value and, for a binary label, class 1 is the rarer one. Encoders are fitted on all
rows before any split. Features are the numeric columns in order, then one indicator block per
categorical column with the last (highest-index) category dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null in ``columns`` (all columns by default)."""
    return df.dropna(how="any", subset=list(columns) if columns else None)


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, category, idx, frequency`` for every distinct value of every listed column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("category")) for c in columns])
    long = df.select(F.explode(pairs).alias("kv")).select("kv.column", "kv.category")
    freq = long.groupBy("column", "category").agg(F.count(F.lit(1)).alias("frequency"))
    w = Window.partitionBy("column").orderBy(F.desc("frequency"), F.asc("category"))
    return freq.select("column", "category", (F.row_number().over(w) - 1).cast("int").alias("idx"), "frequency")


def encoder(numeric: Sequence[str], categorical: Sequence[str], label: str) -> Pipeline:
    """Indexers (frequency order, unseen values raise), one-hot blocks and the feature assembler."""
    indexed = [f"{c}__idx" for c in categorical]
    blocks = [f"{c}__vec" for c in categorical]
    return Pipeline(stages=[
        StringIndexer(inputCols=[*categorical, label], outputCols=[*indexed, "label"], stringOrderType="frequencyDesc",
                      handleInvalid="error"),
        OneHotEncoder(inputCols=indexed, outputCols=blocks, dropLast=True),
        VectorAssembler(inputCols=[*numeric, *blocks], outputCol="features"),
    ])


def encode(model: PipelineModel, df: DataFrame, key: str) -> DataFrame:
    """``<key>, features (vector), label``."""
    return model.transform(df).select(key, "features", "label")


def in_training(key: str, salt: str = ":100", cut: str = "b3333333") -> Column:
    """Whether the first 8 hex digits of md5(<key> + salt) sort before ``cut``; it depends on the key alone."""
    return F.substring(F.md5(F.concat(F.col(key).cast("string"), F.lit(salt))), 1, 8) < F.lit(cut)


def keyed_split(df: DataFrame, key: str, salt: str = ":100", cut: str = "b3333333") -> DataFrame:
    """``<key>, is_train`` by :func:`in_training`."""
    return df.select(key, in_training(key, salt, cut).alias("is_train"))


def train_test_split(df: DataFrame, weights: tuple[float, float] = (7, 3), seed: int = 100,
                     key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(train, test)``. With ``key``, rows go to train when an md5 threshold of ``<key>:<seed>``
    says so (the share set by ``weights``), which is independent of partitioning; without a key,
    Spark's seeded ``randomSplit``, whose rows depend on how the input is partitioned."""
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    share = weights[0] / (weights[0] + weights[1])
    cut = f"{min(int(share * 16**8), 16**8 - 1):08x}"
    chosen = in_training(key, f":{seed}", cut)
    return df.where(chosen), df.where(~chosen)


def fit_logistic(train: DataFrame, max_iter: int = 200, reg: float = 0.0, elastic_net: float = 0.0) -> LogisticRegressionModel:
    """Binary logistic regression with intercept; unregularised by default."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=elastic_net,
                            maxIter=max_iter, family="binomial")
    return lr.fit(train)


def tune_logistic(train: DataFrame, penalties: Sequence[float], fold: str, folds: int) -> CrossValidatorModel:
    """Compare L2 penalties by cross-validated area under the exact ROC curve, the mean over ``folds``
    folds numbered in column ``fold``; each needs rows of both classes. ``avgMetrics`` has the means in the
    order of ``penalties``, ``bestModel`` the first best penalty fitted again on all rows."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, family="binomial")
    grid = ParamGridBuilder().addGrid(lr.regParam, list(penalties)).build()
    area = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC", numBins=0)
    return CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=area, numFolds=folds, foldCol=fold,
                          parallelism=len(penalties)).fit(train)


def score(model: LogisticRegressionModel, df: DataFrame, key: str) -> DataFrame:
    """``<key>, label, probability`` (of class 1) and ``prediction`` (1.0 when probability > 0.5)."""
    scored = model.transform(df).select(key, "label", vector_to_array("probability")[1].alias("probability"))
    return scored.select(key, "label", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0).alias("prediction"),
                         "probability")
