import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skein.operators import graph as G
from skein.operators.ordering import dense_index, running_totals
from skein.plans import friends
from skein.session import table
from tests.conftest import rows

# The adjacency lists of a small friend graph with a triangle-rich component, a chain end,
# an isolated user and a separate pair.
ADJ = {1: "2,3", 2: "1,3,4", 3: "1,2,4", 4: "2,3,5", 5: "4", 6: "", 7: "8", 8: "7"}


@pytest.fixture(scope="module")
def lists(spark):
    return spark.createDataFrame(sorted(ADJ.items()), "user_id BIGINT, friends STRING")


def graph(lists):
    edges = G.friend_edges(lists)
    return G.graph_vertices(lists, edges), edges


def test_friend_edges_keep_every_entry(spark):
    df = spark.createDataFrame([(1, "2,2,1,9"), (2, ""), (3, "1")], "user_id BIGINT, friends STRING")
    assert rows(G.friend_edges(df)) == [(1, 1), (1, 2), (1, 2), (1, 9), (3, 1)]


def test_components_and_export(lists):
    vertices, edges = graph(lists)
    labels = G.connected_components(vertices, edges)
    assert rows(labels) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (6, 6), (7, 7), (8, 7)]
    members = labels.join(G.component_sizes(labels).where("size = 2"), "component").select("id")
    idx = dense_index(members, "id")
    assert rows(idx) == [(7, 0), (8, 1)]
    assert rows(G.induced_edges(edges, members)) == [(7, 8), (8, 7)]


def test_components_on_a_long_chain(spark):
    n = 300
    lists = spark.createDataFrame([(i, str(i + 1) if i < n else "") for i in range(1, n + 1)], "user_id BIGINT, friends STRING")
    vertices, edges = graph(lists)
    assert {r["component"] for r in G.connected_components(vertices, edges).collect()} == {1}


PR_CONVERGED = {1: 0.930957, 2: 1.329641, 3: 1.329641, 4: 1.388480, 5: 0.567588, 6: 0.180180, 7: 1.136757, 8: 1.136757}
PR_FIXED = {1: 0.934822, 2: 1.370463, 3: 1.370463, 4: 1.419420, 5: 0.538634, 6: 0.112676, 7: 1.126761, 8: 1.126761}


def test_pagerank_values(lists):
    vertices, edges = graph(lists)
    conv = {r["id"]: r["pagerank"] for r in G.pagerank_converged(vertices, edges, 0.15, 0.01).collect()}
    fixed = {r["id"]: r["pagerank"] for r in G.pagerank_fixed(vertices, edges, 0.1, 20).collect()}
    assert conv == pytest.approx(PR_CONVERGED, abs=1e-6)
    assert fixed == pytest.approx(PR_FIXED, abs=1e-6)
    assert sum(fixed.values()) == pytest.approx(8.0)


def _union_find(pairs, ids):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: min(g) for g in groups.values() for i in g}


def test_components_match_union_find_on_table(spark, small_dir):
    lists = table(spark, small_dir, "friend_lists")
    vertices, edges = graph(lists)
    pairs = [(r["src"], r["dst"]) for r in edges.collect()]
    ids = [r["id"] for r in vertices.collect()]
    want = _union_find(pairs, ids)
    assert dict(rows(G.connected_components(vertices, edges))) == want


def _numpy_pagerank_fixed(vertices, edges):
    ids = sorted(r["id"] for r in vertices.collect())
    pos = {v: i for i, v in enumerate(ids)}
    e = [(pos[r["src"]], pos[r["dst"]]) for r in edges.collect()]
    out = np.bincount([s for s, _ in e], minlength=len(ids)).astype(float)
    r = np.ones(len(ids))
    for _ in range(20):
        contrib = np.zeros(len(ids))
        for s, d in e:
            contrib[d] += r[s] / out[s]
        r = 0.1 + 0.9 * contrib
    return ids, r * len(ids) / r.sum()


def test_pagerank_with_a_source_holding_most_edges(spark):
    # One hub lists 300 users; a few users list each other and the hub.
    data = [(0, ",".join(str(i) for i in range(1, 301)))] + [(i, f"{i + 1},0") for i in range(1, 20)]
    lists = spark.createDataFrame(data, "user_id BIGINT, friends STRING")
    vertices, edges = graph(lists)
    ids, want = _numpy_pagerank_fixed(vertices, edges)
    got = dict(rows(G.pagerank_fixed(vertices, edges, 0.1, 20)))
    assert np.allclose([got[i] for i in ids], want, rtol=1e-9)
    conv = dict(rows(G.pagerank_converged(vertices, edges, 0.15, 0.01)))
    pos = {v: i for i, v in enumerate(ids)}
    e = [(pos[r["src"]], pos[r["dst"]]) for r in edges.collect()]
    out = np.bincount([s for s, _ in e], minlength=len(ids)).astype(float)
    r = np.full(len(ids), 0.15)
    delta = r.copy()
    while True:
        senders = (delta > 0.01) & (out > 0)
        if not senders.any():
            break
        got = np.zeros(len(ids))
        for s, d in e:
            if senders[s]:
                got[d] += delta[s] / out[s]
        delta = 0.85 * got
        r = r + delta
    r = r * len(ids) / r.sum()
    assert np.allclose([conv[i] for i in ids], r, rtol=1e-9)


def test_pagerank_fixed_matches_numpy_on_table(spark, small_dir):
    lists = table(spark, small_dir, "friend_lists")
    vertices, edges = graph(lists)
    ids = sorted(r["id"] for r in vertices.collect())
    pos = {v: i for i, v in enumerate(ids)}
    e = [(pos[r["src"]], pos[r["dst"]]) for r in edges.collect()]
    out = np.bincount([s for s, _ in e], minlength=len(ids)).astype(float)
    r = np.ones(len(ids))
    for _ in range(20):
        contrib = np.zeros(len(ids))
        for s, d in e:
            contrib[d] += r[s] / out[s]
        r = 0.1 + 0.9 * contrib
    r = r * len(ids) / r.sum()
    got = dict(rows(G.pagerank_fixed(vertices, edges, 0.1, 20)))
    assert np.allclose([got[i] for i in ids], r, rtol=1e-9)


def test_running_totals_across_buckets(spark):
    df = spark.createDataFrame([(i * 7 % 1000, i) for i in range(1000)], "k BIGINT, v BIGINT")
    got = running_totals(df, "k", {"s": df["v"]}, buckets=7)
    kv = sorted((r["k"], r["v"]) for r in df.collect())
    acc, want = 0, {}
    for k, v in kv:
        acc += v
        want[k] = acc
    assert {r["k"]: r["s"] for r in got.collect()} == want


def test_top_pagerank_and_report_shapes(spark, small_dir):
    top = friends.top_pagerank(spark, small_dir)
    assert top.count() == 20
    report = friends.graph_summary_report(spark, small_dir)
    sections = {r["section"] for r in report.collect()}
    assert {"components", "top_component", "pagerank_converged", "pagerank_fixed"} <= sections



@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 40), st.integers(1, 40)), max_size=60))
def test_components_of_random_graphs_match_union_find(spark, pairs):
    data = {}
    for a, b in pairs:
        data.setdefault(a, []).append(str(b))
    lists = spark.createDataFrame([(k, ",".join(v)) for k, v in sorted(data.items())] or [(1, "")],
                                  "user_id BIGINT, friends STRING")
    vertices, edges = graph(lists)
    ids = [r["id"] for r in vertices.collect()]
    want = _union_find([(r["src"], r["dst"]) for r in edges.collect()], ids)
    assert dict(rows(G.connected_components(vertices, edges))) == want
