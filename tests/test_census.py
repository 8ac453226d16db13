import numpy as np
import pytest

from skein.plans import census


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return str(data_root / "sf0.01")


def _newton_fit(x, y, penalty=0.0):
    """Logistic regression with intercept by Newton steps on standardised data: mean log loss plus
    half the penalty for each squared coefficient."""
    xt = np.hstack([np.ones((len(x), 1)), x])
    mu, sd = xt.mean(0), xt.std(0)
    mu[0], sd[0] = 0.0, 1.0
    sd[sd == 0] = 1.0
    z = (xt - mu) / sd
    w, ridge = np.zeros(z.shape[1]), np.full(z.shape[1], penalty * len(x))
    ridge[0] = 0.0
    for _ in range(200):
        p = 1 / (1 + np.exp(-z @ w))
        h = (z.T * (p * (1 - p))) @ z + np.diag(ridge + 1e-9)
        step = np.linalg.solve(h, z.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-10:
            break
    return lambda xs: 1 / (1 + np.exp(-((np.hstack([np.ones((len(xs), 1)), xs]) - mu) / sd) @ w))


def _auc(score, label):
    pos, neg = score[label == 1], score[label == 0]
    return ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))


def test_model_matches_maximum_likelihood(spark, mid_dir):
    feats = census.census_features(spark, mid_dir).toPandas()
    split = census.census_split(spark, mid_dir).toPandas()
    df = feats.merge(split, on="person_id")
    x, y, train = np.stack(df.features.to_numpy()), df.label.to_numpy(), df.is_train.to_numpy()
    prob = _newton_fit(x[train], y[train])(x)
    ref = dict(zip(df.person_id, prob))

    pred = census.income_predictions(spark, mid_dir).toPandas()
    assert len(pred) == (~train).sum()
    assert max(abs(p - ref[i]) for i, p in zip(pred.person_id, pred.probability)) < 0.02
    agree = np.mean([(p == (1.0 if ref[i] > 0.5 else 0.0)) for i, p in zip(pred.person_id, pred.prediction)])
    assert agree >= 0.99

    job = {r["split"]: r for r in census.income_classifier_job(spark, mid_dir).collect()}
    for name, mask in (("train", train), ("test", ~train)):
        assert job[name]["rows"] == mask.sum()
        assert job[name]["auc"] == pytest.approx(_auc(prob[mask], y[mask]), abs=0.005)
        assert job[name]["accuracy"] == pytest.approx(np.mean((prob[mask] > 0.5) == y[mask]), abs=0.005)

    cells = {(r["actual"], r["predicted"]): r["count"] for r in census.income_confusion_matrix(spark, mid_dir).collect()}
    assert len(cells) == 4 and sum(cells.values()) == (~train).sum()
    assert cells[(1.0, 0.0)] + cells[(1.0, 1.0)] == int(y[~train].sum())


def test_features_have_one_block_per_category_minus_one(spark, small_dir):
    index = census.category_indexing(spark, small_dir).toPandas()
    width = 6 + sum(int((index["column"] == c).sum()) - 1 for c in census.CATEGORICAL)
    rows = census.census_features(spark, small_dir).collect()
    assert {len(r["features"]) for r in rows} == {width}
    assert {r["label"] for r in rows} <= {0.0, 1.0}


def test_tuning_matches_exact_minima(spark, mid_dir):
    df = census.census_features(spark, mid_dir).join(census.census_split(spark, mid_dir), "person_id").where("is_train").toPandas()
    x, y, fold = np.stack(df.features.to_numpy()), df.label.to_numpy(), df.person_id.to_numpy() % 5
    found = {r["penalty"]: r for r in census.income_model_tuning(spark, mid_dir).collect()}
    assert list(found) == [0.001, 0.01, 0.1, 1.0]
    for penalty, row in found.items():
        fits = [_newton_fit(x[fold != k], y[fold != k], penalty) for k in range(5)]
        auc = np.mean([_auc(fit(x[fold == k]), y[fold == k]) for k, fit in enumerate(fits)])
        assert row["auc"] == pytest.approx(auc, rel=0.005)
    assert [p for p, r in found.items() if r["best"]] == [max(found, key=lambda p: (found[p]["auc"], -p))]


def test_group_report_counts_the_predictions(spark, data_root):
    small = str(data_root / "sf0.001")
    report = census.income_group_report(spark, small).toPandas()
    scored = census.income_predictions(spark, small).toPandas()
    hit = (scored.label == 1) & (scored.prediction == 1)
    want = [len(scored), (scored.label == 1).sum(), (scored.prediction == 1).sum(), hit.sum()]
    sums = report.groupby("column")[["rows", "actual", "predicted", "found"]].sum()
    assert sorted(sums.index) == sorted(census.CATEGORICAL)
    assert all(row == want for row in sums.to_numpy().tolist())
    assert not report.duplicated(["column", "category"]).any()
