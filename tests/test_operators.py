import datetime as dt
from itertools import combinations

from pyspark.sql import functions as F

from skein.functions.text import remove_stop_words
from skein.operators import clustering as K
from skein.operators import graph as G
from skein.operators import messages as MSG
from skein.operators import metrics as M
from skein.operators import reports as R
from skein.operators.relational import align_series, filter_keys, pairs_within
from tests.conftest import rows


def test_filter_keys_by_list_and_by_frame(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "user_id BIGINT, v STRING")
    keys = spark.createDataFrame([(3,), (1,), (1,)], "k BIGINT")
    assert rows(filter_keys(df, "user_id", [2])) == [(2, "b")]
    assert rows(filter_keys(df, "user_id", keys)) == [(1, "a"), (3, "c")]


def test_remove_stop_words_keeps_repeats(spark):
    df = spark.createDataFrame([(["the", "cat", "cat", "and", "t", "hat"],)], "tokens ARRAY<STRING>")
    assert df.select(remove_stop_words(F.col("tokens"))).first()[0] == ["cat", "cat", "hat"]


def test_pivot_equals_aligned_series(spark):
    t1, t2, t3 = (dt.datetime(2026, 3, 2, 10, m) for m in (1, 2, 3))
    counts = spark.createDataFrame(
        [(t1, "a", 2), (t2, "a", 1), (t2, "b", 3), (t3, "z", 9)], "time TIMESTAMP, word STRING, count BIGINT"
    )
    series = [R.keyword_series(counts, [k]).select("time", F.col("count").alias(k)) for k in ("a", "b")]
    aligned = align_series(series)
    assert rows(aligned) == rows(R.pivot_counts(counts, ["a", "b"])) == [(t1, 2, 0), (t2, 1, 3)]
    drill = R.period_breakdown(R.pivot_counts(counts, ["a", "b"]), ["a", "b"], t2)
    assert rows(drill) == [(t2, "a", 1), (t2, "b", 3)]


def test_members_relabel_and_top(spark):
    labels = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (9, 5), (7, 7)], "id BIGINT, component BIGINT")
    members = G.component_members(labels, 2)
    assert rows(members) == [(1,), (2,), (5,), (9,)]
    index = spark.createDataFrame([(1, 0), (2, 1), (5, 2), (9, 3)], "id BIGINT, idx BIGINT")
    edges = spark.createDataFrame([(1, 2), (9, 5), (7, 1)], "src BIGINT, dst BIGINT")
    assert rows(G.relabel_edges(edges, index)) == [(0, 1), (3, 2)]
    assert [tuple(r) for r in G.top_components(labels, 2).collect()] == [(1, 1, 2, 2), (2, 5, 2, 4)]
    assert tuple(G.component_count(labels).first()) == (3, 5)


def test_cost_and_update(spark):
    pts = spark.createDataFrame([(1, [0.0, 0.0]), (2, [0.0, 2.0]), (3, [10.0, 0.0])], "point_id BIGINT, features ARRAY<DOUBLE>")
    seeds = [(0, [0.0, 0.0]), (1, [10.0, 0.0])]
    assert K.clustering_cost(pts, seeds, 2).first()["cost"] == 4.0
    moved = K.update_centroids(K.assign_clusters(pts, seeds, 2, keep_features=True), 2)
    assert rows(moved) == [(0, [0.0, 1.0]), (1, [10.0, 0.0])]


def test_pairs_within_groups_come_once_whatever_the_blocks(spark):
    members = {"x": range(7), "y": [3, 9], "z": [5]}
    df = spark.createDataFrame([(g, m, m * 10) for g in members for m in members[g]], "g STRING, m INT, v INT")
    want = sorted((g, a, a * 10, b, b * 10) for g in members for a, b in combinations(members[g], 2))
    for block in (1, 2, 1000):
        assert rows(pairs_within(df, "g", "m", block, keep_group=True), "g", "m_a", "v_a", "m_b", "v_b") == want
    assert pairs_within(df, "g", "m").columns == ["m_a", "v_a", "m_b", "v_b"]


def test_triangles_match_a_plain_count(spark):
    # Vertex 0 is a hub that everybody is linked to; repeats, both directions and self edges change nothing.
    edges = [(0, i) for i in range(1, 12)] + [(2, 1), (1, 2), (3, 2), (3, 1), (4, 3), (4, 3), (7, 8), (9, 9), (20, 21)]
    near = {v: set() for v in [*range(12), 20, 21, 30]}
    for a, b in edges:
        if a != b:
            near[a].add(b), near[b].add(a)
    want = []
    for v, friends in sorted(near.items()):
        n, found = len(friends), sum(b in near[a] for a, b in combinations(friends, 2))
        want.append((v, n, found, found / (n * (n - 1) / 2) if n > 1 else None))
    vertices = spark.createDataFrame([(v,) for v in near], "id LONG")
    got = G.triangles(vertices, spark.createDataFrame(edges, "src LONG, dst LONG"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == want


def test_trending_compares_with_the_calendar_day_before(spark):
    at = lambda day, hour=0: dt.datetime(2026, 3, day, hour, 30, tzinfo=dt.timezone.utc)
    uses = [(at(2), 1, "#a"), (at(2, 23), 1, "#a"), (at(2), 2, "#a"), (at(2), 1, "#b"),
            (at(3), 1, "#a"), (at(3), 2, "#b"), (at(3), 3, "#b"), (at(5), 1, "#b"), (at(5), 1, "#a")]
    got = MSG.trending(spark.createDataFrame(uses, "ts TIMESTAMP, author_id LONG, tag STRING"), "tag")
    day = lambda d: dt.date(2026, 3, d)
    assert rows(got) == [(day(2), 1, "#a", 2, 0), (day(2), 2, "#b", 1, 0), (day(3), 1, "#b", 2, 1),
                         (day(5), 1, "#a", 1, 0), (day(5), 2, "#b", 1, 0)]


def test_group_counts_add_up_alike_in_every_column(spark):
    people = [("f", "x", 1.0, 1.0), ("f", "y", 1.0, 0.0), ("m", "y", 0.0, 1.0), ("m", "y", 0.0, 0.0)]
    got = M.group_counts(spark.createDataFrame(people, "sex STRING, race STRING, label DOUBLE, prediction DOUBLE"), ["sex", "race"])
    assert rows(got) == [("race", "x", 1, 1, 1, 1), ("race", "y", 3, 1, 1, 0), ("sex", "f", 2, 2, 1, 1), ("sex", "m", 2, 0, 1, 0)]
