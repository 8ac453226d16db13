import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.operators import clustering as K
from skein.plans import clustering as plans
from tests.conftest import rows

POINTS = [(1, [0.0, 0.0]), (2, [0.0, 2.0]), (3, [10.0, 0.0]), (4, [10.0, 2.0]), (5, [5.0, 1.0])]
SEEDS = [(0, [0.0, 0.0]), (1, [10.0, 0.0]), (2, [100.0, 100.0])]


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(POINTS, "point_id BIGINT, features ARRAY<DOUBLE>")


def test_tie_goes_to_lowest_cluster_and_empty_cluster_disappears(spark, points):
    assigned = dict(rows(K.assign_clusters(points, SEEDS, 2).select("point_id", "cluster")))
    assert assigned[5] == 0
    result = K.kmeans(points, SEEDS, norm=2, iterations=3)
    assert [c for c, _ in result.centroids] == [0, 1]
    assert result.centroids[0][1] == pytest.approx([5 / 3, 1.0])
    assert result.centroids[1][1] == pytest.approx([10.0, 1.0])


def test_costs_l2_and_l1(spark, points):
    l2 = K.kmeans(points, SEEDS, norm=2, iterations=2).costs
    assert l2[0] == pytest.approx(34.0) and l2[1] == pytest.approx(20.666667, abs=1e-6)
    l1 = K.kmeans(points, SEEDS, norm=1, iterations=2).costs
    assert l1[0] == pytest.approx(10.0) and l1[1] == pytest.approx(10.666667, abs=1e-6)
    assert len(K.kmeans(points, SEEDS, norm=2, iterations=20).costs) == 21


def test_parse_points_quarantines_bad_lines(spark):
    # Lines with tabs and extra spaces, too few values, a non-number, a comma decimal and an overflow.
    lines = [(1, " 1 2\t3 "), (2, "1 2"), (3, "1 ? 3"), (4, "1 2 1,5"), (5, "1 2 1e999"), (6, "1.5 -2 3e2"), (7, "1 NaN 2")]
    df = spark.createDataFrame(lines, "point_id BIGINT, coords STRING")
    valid, bad = K.parse_points(df, "point_id", "coords", 3)
    assert rows(valid) == [(1, [1.0, 2.0, 3.0]), (6, [1.5, -2.0, 300.0])]
    reasons = dict(rows(bad.select("point_id", "reason")))
    assert reasons == {2: "wrong_field_count", 3: "not_a_number", 4: "not_a_number", 5: "not_finite", 7: "not_a_number"}


def test_l2_cost_never_rises_and_matches_numpy(spark, small_dir):
    valid, _ = plans._parsed(spark, small_dir)
    pts = np.array([r["features"] for r in valid.orderBy("point_id").collect()])
    seeds = plans._seeds(spark, small_dir, "c1")
    result = K.kmeans(valid, seeds, norm=2, iterations=20)
    assert all(b <= a * (1 + 1e-12) for a, b in zip(result.costs, result.costs[1:]))
    cents = {c: np.array(v) for c, v in seeds}
    for it in range(21):
        ids = sorted(cents)
        m = np.array([cents[i] for i in ids])
        d = ((pts[:, None, :] - m[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        assert result.costs[it] == pytest.approx(d.min(1).sum(), rel=1e-9)
        cents = {ids[j]: pts[a == j].mean(0) for j in range(len(ids)) if (a == j).any()}


def test_projection_matches_numpy_up_to_sign(spark, small_dir):
    proj = {r["point_id"]: (r["x"], r["y"]) for r in plans.cluster_projection_2d(spark, small_dir).collect()}
    valid, _ = plans._parsed(spark, small_dir)
    data = sorted((r["point_id"], r["features"]) for r in valid.collect())
    x = np.array([f for _, f in data])
    centred = x - x.mean(0)
    _, vecs = np.linalg.eigh(np.cov(centred.T))
    for col, axis in ((0, vecs[:, -1]), (1, vecs[:, -2])):
        got = np.array([proj[i][col] for i, _ in data])
        want = centred @ axis
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-6 * max(1.0, np.abs(want).max())


def test_drawn_seeds_have_different_coordinates(spark):
    points = spark.createDataFrame([(i, [float(i % 3), 0.0]) for i in range(30)], "point_id LONG, features ARRAY<DOUBLE>")
    for seeds in K.spread_seeds(points, "point_id", k=5, runs=3):
        assert sorted(v[0] for _, v in seeds) == [0.0, 1.0, 2.0]
        assert all(v[0] == i % 3 for i, v in seeds)
    assert K.spread_seeds(points.where("false"), "point_id", k=5, runs=2) == [[], []]


def test_own_seeds_do_no_worse_than_given_ones(spark, small_dir):
    found = plans.kmeans_new_seeds(spark, small_dir).collect()
    points = plans.point_parse_validation(spark, small_dir)
    assert sum(r["size"] for r in found) == points.count()
    centroids = [(r["cluster"], r["centroid"]) for r in found if r["centroid"]]
    costs = plans.kmeans_seeding_comparison(spark, small_dir).where("norm = 2 AND iteration = 20")
    assert K.clustering_cost(points, centroids).first()["cost"] <= min(r["cost"] for r in costs.collect()) * (1 + 1e-9)


def test_one_picture_of_four_seedings(spark, small_dir):
    placed = plans.cluster_projection_2d_seed_sets(spark, small_dir)
    n = plans.point_parse_validation(spark, small_dir).count()
    assert {(r["centroid_set"], r["norm"], r["count"]) for r in placed.groupBy("centroid_set", "norm").count().collect()} == {
        (s, norm, n) for s in ("c1", "c2") for norm in (1, 2)}
    assert placed.groupBy("point_id").agg(F.countDistinct("x", "y").alias("places")).where("places > 1").count() == 0
    one = placed.where("centroid_set = 'c1' AND norm = 2").select("point_id", "cluster")
    assert one.exceptAll(plans.kmeans_assignments(spark, small_dir).select("point_id", "cluster")).count() == 0
