import pytest

from skein.operators import classify as C
from skein.operators import metrics as M
from tests.conftest import rows

SCORED = [(1, 1.0, 0.9), (2, 0.0, 0.8), (3, 1.0, 0.8), (4, 1.0, 0.5), (5, 0.0, 0.2)]


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame(SCORED, "id BIGINT, label DOUBLE, probability DOUBLE")
    return df.selectExpr("*", "CASE WHEN probability > 0.5 THEN 1.0 ELSE 0.0 END AS prediction")


def test_auc_accuracy_confusion(scored):
    assert M.area_under_roc(scored).first()["auc"] == pytest.approx(0.75)
    assert M.accuracy(scored).first()["accuracy"] == pytest.approx(0.6)
    assert rows(M.confusion_matrix(scored)) == [(0.0, 0.0, 1), (0.0, 1.0, 1), (1.0, 0.0, 1), (1.0, 1.0, 2)]


def test_roc_and_pr_points(scored):
    roc = sorted((round(r["fpr"], 6), round(r["tpr"], 6)) for r in M.roc_curve(scored).collect())
    assert roc == [(0.0, 0.0), (0.0, round(1 / 3, 6)), (0.5, round(2 / 3, 6)), (0.5, 1.0), (1.0, 1.0)]
    pr = sorted((round(r["recall"], 6), round(r["precision"], 6)) for r in M.pr_curve(scored).collect())
    assert pr == [(0.0, 1.0), (round(1 / 3, 6), 1.0), (round(2 / 3, 6), round(2 / 3, 6)), (1.0, 0.6), (1.0, 0.75)]


def test_keyed_split_is_partition_independent(spark):
    df = spark.range(1000).withColumnRenamed("id", "person_id")
    a = rows(C.keyed_split(df, "person_id"))
    b = rows(C.keyed_split(df.repartition(7), "person_id"))
    assert a == b
    share = sum(1 for _, t in a if t) / len(a)
    assert 0.6 < share < 0.8


def test_category_index_orders_by_frequency_then_value(spark):
    df = spark.createDataFrame([(" b",), (" a",), (" b",), (" c",), (" a",), (" ?",)], "x STRING")
    got = rows(C.category_index(df, ["x"]).select("category", "idx", "frequency"))
    assert got == [(" ?", 2, 1), (" a", 0, 2), (" b", 1, 2), (" c", 3, 1)]


def test_train_test_split_keyed_matches_split_rule(spark):
    df = spark.range(2000).withColumnRenamed("id", "person_id")
    train, test = C.train_test_split(df, key="person_id")
    assert train.count() + test.count() == 2000
    assert train.join(test, "person_id").count() == 0
    flags = dict(rows(C.keyed_split(df, "person_id")))
    assert all(flags[r["person_id"]] for r in train.collect())
