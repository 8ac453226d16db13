"""Income classification jobs over the ``census`` person records."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import classify as C
from skein.operators import metrics as M
from skein.session import run_dir, table
from skein.sources.writers import write_table

KEY = "person_id"
NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex",
               "native_country"]
LABEL = "income"
COLUMNS = [KEY, "age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
           "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country", LABEL]


def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_incomplete(table(spark, data_dir, "census", COLUMNS))


def census_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep complete census rows unchanged (leading spaces and " ?" kept) and write them as the
    cleaned training source."""
    out = out_dir or run_dir(spark, "census_load")
    write_table(_complete(spark, data_dir), out)
    return spark.read.parquet(out)


def category_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered index of every categorical value and of the label."""
    return C.category_index(_complete(spark, data_dir), [*CATEGORICAL, LABEL])


class _Prepared:
    """Encoded rows with their split, stored once per run and reused by every step."""

    def __init__(self, spark: SparkSession, data_dir: str, out: str):
        self.complete = complete = spark.read.parquet(self._store(spark, data_dir, out))
        self.encoder = C.encoder(NUMERIC, CATEGORICAL, LABEL).fit(complete)
        self.encoder.write().overwrite().save(f"{out}/encoder")
        encoded = C.encode(self.encoder, complete, KEY).withColumn("is_train", C.in_training(KEY))
        write_table(encoded, f"{out}/encoded")
        self.rows = spark.read.parquet(f"{out}/encoded")
        self.train = self.rows.where("is_train")
        self.test = self.rows.where("NOT is_train")
        self.out = out

    @staticmethod
    def _store(spark: SparkSession, data_dir: str, out: str) -> str:
        write_table(_complete(spark, data_dir), f"{out}/complete")
        return f"{out}/complete"

    def fit(self):
        model = C.fit_logistic(self.train, max_iter=200)
        model.write().overwrite().save(f"{self.out}/model")
        return model


def _prepared(spark: SparkSession, data_dir: str, job: str) -> _Prepared:
    return _Prepared(spark, data_dir, run_dir(spark, job))


def census_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric feature list (numerics, then one-hot blocks without the last category) and 0/1 label."""
    p = _prepared(spark, data_dir, "census_features")
    return p.rows.select(KEY, vector_to_array("features").alias("features"), "label")


def census_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed ~70/30 split of complete rows by md5 of ``<person_id>:100``."""
    return C.keyed_split(_complete(spark, data_dir), KEY)


def income_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised logistic regression on the training rows: intercept and coefficients."""
    p = _prepared(spark, data_dir, "income_model_fit")
    model = p.fit()
    row = [(float(model.intercept), [float(x) for x in model.coefficients.toArray()], int(model.summary.totalIterations))]
    return spark.createDataFrame(row, "intercept DOUBLE, coefficients ARRAY<DOUBLE>, iterations INT")


def income_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored: label, predicted class and probability of the rarer class."""
    p = _prepared(spark, data_dir, "income_predictions")
    model = p.fit()
    write_table(C.score(model, p.test, KEY), f"{p.out}/predictions")
    return spark.read.parquet(f"{p.out}/predictions")


def training_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC points (fpr, tpr) of the model on its training rows, one per distinct score."""
    p = _prepared(spark, data_dir, "training_roc_curve")
    return M.roc_curve(C.score(p.fit(), p.train, KEY))


def training_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall points of the model on its training rows, one per distinct score."""
    p = _prepared(spark, data_dir, "training_pr_curve")
    return M.pr_curve(C.score(p.fit(), p.train, KEY))


def income_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of test rows by actual and predicted class, all four cells."""
    p = _prepared(spark, data_dir, "income_confusion_matrix")
    return M.confusion_matrix(C.score(p.fit(), p.test, KEY))


def income_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the model serves each group of people: actual, predicted and found high earners on the test rows."""
    p = _prepared(spark, data_dir, "income_group_report")
    people = p.complete.select(KEY, *CATEGORICAL)
    return M.group_counts(C.score(p.fit(), p.test, KEY).join(people, KEY), CATEGORICAL)


def income_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: clean, encode on all rows, split, fit, save the model, write the training ROC
    and PR curves and the test confusion matrix; returns AUC and accuracy per split."""
    p = _prepared(spark, data_dir, "income_classifier_job")
    model = p.fit()
    write_table(C.score(model, p.rows, KEY).withColumn("is_train", C.in_training(KEY)), f"{p.out}/scored")
    scored = spark.read.parquet(f"{p.out}/scored")
    train, test = scored.where("is_train"), scored.where("NOT is_train")
    counts = {}
    for name, rows in (("train", train), ("test", test)):
        write_table(M.threshold_counts(rows), f"{p.out}/{name}_thresholds")
        counts[name] = spark.read.parquet(f"{p.out}/{name}_thresholds")
    write_table(M.roc_curve(train, counts["train"]), f"{p.out}/training_roc")
    write_table(M.pr_curve(train, counts["train"]), f"{p.out}/training_pr")
    write_table(M.confusion_matrix(test), f"{p.out}/test_confusion_matrix")
    parts = []
    for name, rows in (("train", train), ("test", test)):
        auc = M.area_under_roc(rows, counts[name]).first()["auc"]
        acc = rows.agg(F.count(F.lit(1)).alias("rows"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
        parts.append((name, int(acc["rows"]), auc, acc["a"]))
    return spark.createDataFrame(parts, "split STRING, rows BIGINT, auc DOUBLE, accuracy DOUBLE")


#: L2 penalties to compare, smallest first.
PENALTIES = (0.001, 0.01, 0.1, 1.0)


def income_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four penalties by five-fold cross-validation on the training rows (fold = person_id
    modulo 5), then fit the best one on all of them and save that model."""
    p = _prepared(spark, data_dir, "income_model_tuning")
    tuned = C.tune_logistic(p.train.withColumn("fold", F.pmod(KEY, F.lit(5)).cast("int")), PENALTIES, "fold", 5)
    tuned.bestModel.write().overwrite().save(f"{p.out}/model")
    best = tuned.avgMetrics.index(max(tuned.avgMetrics))
    rows = [(penalty, float(auc), i == best) for i, (penalty, auc) in enumerate(zip(PENALTIES, tuned.avgMetrics))]
    return spark.createDataFrame(rows, "penalty DOUBLE, auc DOUBLE, best BOOLEAN")


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

_COMPLETE_SQL = "SELECT * FROM census WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in COLUMNS)

CENSUS_LOAD_SQL = f"SELECT {', '.join(COLUMNS)} FROM ({_COMPLETE_SQL})"

CATEGORY_INDEXING_SQL = f"""
WITH complete AS ({_COMPLETE_SQL}),
long AS ({' UNION ALL '.join(f"SELECT '{c}' AS \"column\", {c} AS category FROM complete" for c in [*CATEGORICAL, LABEL])}),
freq AS (SELECT "column", category, count(*)::BIGINT AS frequency FROM long GROUP BY "column", category)
SELECT "column", category, CAST(row_number() OVER (PARTITION BY "column" ORDER BY frequency DESC, category) - 1 AS INTEGER) AS idx,
       frequency FROM freq
"""

CENSUS_SPLIT_SQL = f"""
SELECT person_id, substr(md5(CAST(person_id AS VARCHAR) || ':100'), 1, 8) < 'b3333333' AS is_train
FROM ({_COMPLETE_SQL})
"""


def _features_sql() -> str:
    joins, blocks = [], []
    for i, c in enumerate(CATEGORICAL):
        joins.append(f"JOIN ix i{i} ON i{i}.\"column\" = '{c}' AND i{i}.category = r.{c}")
        blocks.append(
            f"list_transform(range((SELECT count(*) FROM ix WHERE \"column\" = '{c}') - 1), "
            f"lambda j: CASE WHEN j = i{i}.idx THEN 1.0 ELSE 0.0 END)"
        )
    numeric = "[" + ", ".join(f"CAST(r.{c} AS DOUBLE)" for c in NUMERIC) + "]"
    return f"""
WITH ix AS ({CATEGORY_INDEXING_SQL}), r AS ({_COMPLETE_SQL})
SELECT r.person_id, list_concat({numeric}, {', '.join(blocks)}) AS features, CAST(il.idx AS DOUBLE) AS label
FROM r {' '.join(joins)} JOIN ix il ON il."column" = 'income' AND il.category = r.income
"""


CENSUS_FEATURES_SQL = _features_sql()
